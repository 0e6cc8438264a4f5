"""Test text processing against pure-Python reference implementations on generated input."""

import re
import unicodedata
from itertools import islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chirptally.functions import text as rules
from chirptally.operators.dictionary import (
    MAX_INLINE_ALIASES,
    InlineDictionary,
    JoinedDictionary,
    load_dictionary,
)
from chirptally.operators.tracking import MAX_INLINE_KEYWORDS, Subscriptions
from chirptally.queries.inputs import load_entity_dictionary
from chirptally.sources.schemas import SCHEMAS
from tests.awkward import TEXT_FRAGMENTS
from tests.builders import ALIASES
from tests.compare import collect_sorted_rows

# Use only Unicode blocks that are identical in the Unicode versions used by Python and Java.
_characters = st.characters(max_codepoint=0x17F) | st.sampled_from(
    "ǖẤệṩÅİẞŁøЙё́҃ि‘’“”…"
)
_texts = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, " ", " ", " "]) | _characters, max_size=25
).map("".join)
_batches = st.lists(_texts, min_size=60, max_size=60)

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def _reference_fold(text):
    def strip_diacritics(char):
        base_char = unicodedata.normalize("NFD", char)[0]
        return base_char if base_char.isascii() and base_char.isalpha() else char

    chars = (
        strip_diacritics(char)
        for char in text
        if not unicodedata.category(char).startswith("M")
    )
    replacements = {"ß": "ss", "…": "...", "‘": "'", "’": "'", "“": '"', "”": '"'}
    return "".join(replacements.get(char, char) for char in chars)


def _reference_clean_tokens(text):
    return [
        _reference_fold(token).lower()
        for token in re.sub("[#',.]", "", text).split(" ")
    ]


def _make_text_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id BIGINT, text STRING")


@few_examples
@given(_batches)
def test_normalization_and_tokenization_match_reference(spark, texts):
    result = _make_text_df(spark, texts).select(
        "id",
        rules.normalize_text("text").alias("folded"),
        rules.clean_tokens("text").alias("tokens"),
        rules.count_split_tokens("text").alias("count"),
        rules.extract_words("text").alias("words"),
    )
    for (_, normalized, tokens, count, words), text in zip(
        collect_sorted_rows(result), texts, strict=True
    ):
        assert normalized == _reference_fold(text)
        assert tokens == _reference_clean_tokens(text)
        assert count == len(tokens)
        assert words == re.findall("[a-z0-9_]+", _reference_fold(text).lower())


@few_examples
@given(_batches)
def test_inline_and_joined_dictionaries_count_tokens_containing_alias(
    spark, empty_dir, texts
):
    inline = load_entity_dictionary(spark, empty_dir, *ALIASES)
    assert isinstance(inline, InlineDictionary)
    counts = [
        (
            row_id,
            aliases[0],
            sum(
                any(a in token for a in aliases)
                for token in _reference_clean_tokens(text)
            ),
        )
        for row_id, text in enumerate(texts)
        for entities in ALIASES.values()
        for aliases in entities
    ]
    expected = sorted(row for row in counts if row[2])
    for dictionary in (inline, JoinedDictionary(inline.entries)):
        assert (
            collect_sorted_rows(
                dictionary.mentions(_make_text_df(spark, texts)).drop("text")
            )
            == expected
        )


@pytest.mark.parametrize("others", [0, 100, MAX_INLINE_KEYWORDS])
def test_keyword_matches_are_independent_of_list_size(spark, others):
    words = ["Almar", "uu", "UU", *(f"otro{n}" for n in range(others))]
    keywords = spark.createDataFrame(
        [(word, "p") for word in words], SCHEMAS["track_keywords"]
    )
    texts = ["#Álmar/UU", "calmar", "Almar u#u", "Almar u#u", "ALMAR", None]
    matches = (
        Subscriptions(keywords)
        .hits(_make_text_df(spark, texts))
        .filter("size(keywords) > 0")
    )
    assert collect_sorted_rows(matches.select("id", "keywords", "exact")) == [
        (0, ["almar", "uu"], []),
        (2, ["almar"], ["almar", "uu"]),
        (3, ["almar"], ["almar", "uu"]),
        (4, ["almar"], []),
    ]


@pytest.mark.parametrize(
    ("size", "kind"),
    [
        (MAX_INLINE_ALIASES, InlineDictionary),
        (MAX_INLINE_ALIASES + 1, JoinedDictionary),
    ],
)
def test_dictionary_switches_to_join_above_inline_limit(spark, size, kind):
    rows = [(f"it's {length}", "p", 1, ["z" * length]) for length in range(1, size + 1)]
    dictionary = load_dictionary(
        spark.createDataFrame(rows, SCHEMAS["tracked_entities"]), "p"
    )
    assert isinstance(dictionary, kind)
    mentions = dictionary.mentions(_make_text_df(spark, ["Z zz z.z.z"])).select(
        "entity", "mentions"
    )
    assert collect_sorted_rows(mentions) == [
        ("it's 1", 3),
        ("it's 2", 2),
        ("it's 3", 1),
    ]


@pytest.mark.parametrize("others", [0, 5000])
def test_nested_and_overlapping_aliases_match_at_any_dictionary_size(spark, others):
    alias_groups = [
        ["ma"],
        ["marea"],
        ["mareante"],
        ["rea", "area"],
        ["ante", "mareantes"],
    ]
    filler_aliases = map("".join, islice(product("qwxyz", repeat=6), others))
    rows = [
        (aliases[0], "p", aliases)
        for aliases in [*alias_groups, *([alias] for alias in filler_aliases)]
    ]
    entries = spark.createDataFrame(
        rows, "entity STRING, profile STRING, aliases ARRAY<STRING>"
    )
    texts = _make_text_df(spark, ["Mareante mama área", "m a", "", None, "#mareantes"])
    assert collect_sorted_rows(
        JoinedDictionary(entries).mentions(texts).drop("text")
    ) == [
        *(
            (0, "ante", 1),
            (0, "ma", 2),
            (0, "marea", 1),
            (0, "mareante", 1),
            (0, "rea", 2),
        ),
        *(
            (4, "ante", 1),
            (4, "ma", 1),
            (4, "marea", 1),
            (4, "mareante", 1),
            (4, "rea", 1),
        ),
    ]


def test_empty_dictionary_returns_no_mentions(spark, empty_dir):
    assert (
        load_entity_dictionary(spark, empty_dir, "unlisted")
        .mentions(_make_text_df(spark, ["faro"]))
        .isEmpty()
    )


def test_extract_content_terms_filters_noise_tokens(spark):
    texts = [
        "RT @ana: Más #Voto &amp; más 2024 y luz… https://x.example/abc",
        "¿Sí? cort…",
        None,
    ]
    terms = _make_text_df(spark, texts).select(
        "id", rules.extract_content_terms("text").alias("terms")
    )
    assert collect_sorted_rows(terms) == [(0, ["#voto", "mas"]), (1, ["si"]), (2, None)]


@pytest.mark.parametrize("copies", [1, 100])
def test_unnormalized_alias_is_rejected(spark, copies):
    rows = [(f"e{n}", "p", ["faro"]) for n in range(copies)] + [
        ("bad", "p", ["Cossío"])
    ]
    entities = spark.createDataFrame(
        rows, "entity STRING, profile STRING, aliases ARRAY<STRING>"
    )
    with pytest.raises(ValueError, match="Cossío"):
        load_dictionary(entities, "p")


def test_multi_word_keyword_is_rejected(spark):
    keywords = spark.createDataFrame(
        [("el faro", "p")], "keyword STRING, profile STRING"
    )
    with pytest.raises(ValueError, match="el faro"):
        Subscriptions(keywords)
