"""Tokenization, normalization and cleaning of tweet text.

This module uses three units of text:

* a *token* is delimited by single spaces; line breaks and tabs are not delimiters;
* a *clean token* is a lowercased token with accents and ``#',.`` removed;
* a *word* is a maximal run of ``[a-z0-9_]`` in the normalized, lowercased text.
"""

import string
import sys
import unicodedata
from functools import cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    startswith,
    translate,
    when,
)

from chirptally.plans.shipping import ship_package

RETWEET_PREFIX = "RT @"

# Punctuation removed (not replaced by spaces) before name matching, so "N.N." becomes "nn".
IGNORED_PUNCTUATION = "#',."

# ASCII replacements for typographic characters.
STRAIGHT_QUOTES = {"‘": "'", "’": "'", "“": '"', "”": '"'}
EXPANSIONS = {"ß": "ss", "…": "..."}

# Match noise first, without capturing it, so that no terms are extracted from it.
_NOISE_PATTERN = r"\Art (?=@)|https?:\S*|[@&]\w+"
_TRUNCATION_PATTERN = r"\.{3}(?: http|\z)"
_TERM_OR_NOISE_PATTERN = (
    rf"(?U)(?:{_NOISE_PATTERN}|([#\p{{L}}]\w++)(?!{_TRUNCATION_PATTERN})|\w+) ?"
)

# Scripts written without spaces, where each character is treated as a separate word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"

# Tokenizer character classes: separator, word character and single-character word.
_GAP, _WORD_PART, _WHOLE_WORD = range(3)

# Number of texts tokenized per batch, which keeps the code point arrays small.
_TEXT_BATCH_SIZE = 500

# Code point ranges to scan for Latin letters and combining marks.
_LATIN_BLOCKS = range(0x80, 0x2200)
_MARK_PLANES = (range(0x20000), range(0xE0000, 0xE1000))


@cache
def accented_letters() -> dict[str, str]:
    """Map each letter that decomposes into an ASCII letter plus accents to that ASCII letter."""
    bases = {
        char: unicodedata.normalize("NFD", char)[0] for char in map(chr, _LATIN_BLOCKS)
    }
    return {char: base for char, base in bases.items() if base in string.ascii_letters}


@cache
def _get_combining_marks() -> str:
    chars = map(chr, chain(*_MARK_PLANES))
    return "".join(char for char in chars if unicodedata.category(char).startswith("M"))


@cache
def _build_lowercase_mapping() -> dict[str, str]:
    letters = accented_letters() | {char: char for char in string.ascii_uppercase}
    return {char: base.lower() for char, base in letters.items()}


def _translate_chars(
    text: Column | str, mapping: dict[str, str], delete_chars: str = ""
) -> Column:
    """Map and delete characters in a single pass, which is much cheaper than one pass per rule."""
    source_chars = "".join(mapping) + delete_chars + _get_combining_marks()
    result = translate(text, source_chars, "".join(mapping.values()))
    for char, replacement in EXPANSIONS.items():
        result = replace(result, lit(char), lit(replacement))
    return result


def _with_ascii_fast_path(
    text: Column | str, ascii_expr: Column | str, unicode_expr: Column
) -> Column:
    """Use ``ascii_expr`` for ASCII-only text to skip unnecessary per-character lookups."""
    ascii_expr = col(ascii_expr) if isinstance(ascii_expr, str) else ascii_expr
    return when(octet_length(text) == length(text), ascii_expr).otherwise(unicode_expr)


def normalize_text(text: Column | str) -> Column:
    """Strip Latin accents and combining marks and normalize punctuation, preserving case."""
    return _with_ascii_fast_path(
        text, text, _translate_chars(text, accented_letters() | STRAIGHT_QUOTES)
    )


def normalize_for_matching(text: Column | str) -> Column:
    """Normalize text into space-separated clean tokens for alias matching.

    Aliases contain only a-z, so other scripts are not lowercased.
    """
    ascii_expr = reduce(replace, map(lit, IGNORED_PUNCTUATION), lower(text))
    unicode_expr = _translate_chars(
        text, _build_lowercase_mapping() | STRAIGHT_QUOTES, IGNORED_PUNCTUATION
    )
    return _with_ascii_fast_path(text, ascii_expr, unicode_expr)


def normalize_for_tokenizing(text: Column | str) -> Column:
    """Strip accents and lowercase Latin letters to prepare text for word extraction."""
    return _with_ascii_fast_path(
        text, lower(text), _translate_chars(text, _build_lowercase_mapping())
    )


def split_tokens(text: Column | str) -> Column:
    """Split text on single spaces, keeping empty tokens."""
    return split(text, " ")


def count_split_tokens(text: Column | str) -> Column:
    """Count tokens without materializing the token array."""
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def clean_tokens(text: Column | str) -> Column:
    """Return Unicode-lowercased tokens with accents and ignored punctuation removed."""
    return split_tokens(lower(normalize_for_matching(text)))


def extract_words(text: Column | str) -> Column:
    """Extract words in order, keeping duplicates."""
    return extract_words_from_normalized(normalize_for_tokenizing(text))


def extract_words_from_normalized(normalized_text: Column | str) -> Column:
    """Extract words from text that is already normalized and lowercased."""
    return regexp_extract_all(normalized_text, lit(r"\w+"), 0)


def extract_unicode_words(text: Column | str) -> Column:
    """Extract lowercase words like :func:`extract_words`, using letters and digits of any script.

    Texts are normalized and tokenized in batches with lookup tables, which is much faster than
    a regex that checks the script of each character.
    """
    char_class_table = _build_char_class_table()

    def tokenize(texts: pa.Array) -> pa.Array:
        batches = [
            texts.slice(offset, _TEXT_BATCH_SIZE)
            for offset in range(0, len(texts), _TEXT_BATCH_SIZE)
        ]
        return pa.concat_arrays(
            [_tokenize_batch(batch, char_class_table) for batch in batches or [texts]]
        )

    ship_package(SparkSession.active())
    return arrow_udf(tokenize, "ARRAY<STRING>")(text)


def _tokenize_batch(texts: pa.Array, char_class_table: np.ndarray) -> pa.Array:
    code_points = _to_code_points(_normalize_to_lines(texts).lower())
    char_classes = char_class_table.take(code_points, mode="clip")
    in_word = char_classes != _GAP
    is_word_start = in_word & (
        (char_classes == _WHOLE_WORD) | (np.roll(char_classes, 1) != _WORD_PART)
    )
    word_bytes = _from_code_points(code_points.compress(in_word)).encode()
    char_offsets = np.flatnonzero(np.frombuffer(word_bytes, np.uint8) & 0xC0 != 0x80)
    word_starts = char_offsets.compress(is_word_start.compress(in_word))
    offsets = np.append(word_starts, len(word_bytes)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, word_bytes))
    )
    row_ends = np.searchsorted(
        np.flatnonzero(is_word_start), np.flatnonzero(code_points == ord("\n"))
    )
    return pa.ListArray.from_arrays(np.append(0, row_ends), words, mask=texts.is_null())


def _normalize_to_lines(texts: pa.Array) -> str:
    """Normalize texts as in :func:`normalize_for_tokenizing` and join them, one per line."""
    lines = pc.replace_substring(texts.fill_null(""), "\n", " ").to_numpy(
        zero_copy_only=False
    )
    code_points = _build_normalization_table().take(
        _to_code_points("\n".join([*lines, ""]))
    )
    normalized_text = _from_code_points(code_points[code_points >= 0])
    for char, replacement in EXPANSIONS.items():
        normalized_text = normalized_text.replace(char, replacement)
    return normalized_text


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalized form, or -1 to delete it."""
    table = np.arange(sys.maxunicode + 1, dtype="<i4")
    mapping = _build_lowercase_mapping()
    table[_to_code_points("".join(mapping))] = _to_code_points(
        "".join(mapping.values())
    )
    table[_to_code_points(_get_combining_marks())] = -1
    return table


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using Spark's regex engine.

    The last entry applies to all higher code points.
    """
    non_surrogates = _from_code_points(
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<i4")
    )
    chars_df = SparkSession.active().createDataFrame(
        pa.table({"chars": [non_surrogates]})
    )
    class_exprs = [
        regexp_replace("chars", f"[^{char_class}]++", "")
        for char_class in (r"\p{L}\p{N}_", _UNSPACED_SCRIPTS)
    ]
    word_chars, unspaced_chars = map(
        _to_code_points, chars_df.select(*class_exprs).first()
    )
    table = np.full(max(word_chars[-1], unspaced_chars[-1]) + 2, _GAP, np.uint8)
    table[word_chars] = _WORD_PART
    table[unspaced_chars] = _WHOLE_WORD
    return table


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def is_hashtag(token: Column | str) -> Column:
    """Check whether a token starts with ``#``, including a bare ``#`` or a truncated hashtag."""
    return startswith(token, lit("#"))


def is_retweet(text: Column | str) -> Column:
    """Check whether the text starts with the retweet prefix."""
    return startswith(text, lit(RETWEET_PREFIX))


def extract_content_terms(text: Column | str) -> Column:
    """Extract the sorted, distinct content words and hashtags, in any script.

    URLs, mentions, the retweet marker, HTML entities and a truncated last word are excluded.
    """
    matches = regexp_extract_all(
        lower(normalize_for_tokenizing(text)), lit(_TERM_OR_NOISE_PATTERN), 1
    )
    return sort_array(array_remove(array_distinct(matches), ""))
