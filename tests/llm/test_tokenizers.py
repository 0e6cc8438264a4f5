"""Tests for token counts, BPE dropout and BPE ids against tokenizer libraries and a naive BPE."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chirptally.llm import queries
from chirptally.llm.arrays import Ragged
from chirptally.llm.byte_pairs import TextEncoder
from chirptally.llm.inputs import (
    BYTE_PAIR_TOKENIZER,
    PIECE_MODEL,
    resolve_tokenizer_path,
)
from chirptally.llm.merge_dropout import (
    decode_block,
    decode_pieces,
    encode_pieces,
    make_dropout_fn,
)
from chirptally.llm.merging import DELETED_ID, MergeRules
from chirptally.llm.piece_model import SPACE_MARK, PieceModel
from chirptally.llm.token_counts import count_block_tokens, count_tokens
from tests.compare import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_other_columns,
    make_edge_case_documents,
)

BLOCKS = st.lists(corpora.TRICKY_TEXT | st.text(max_size=30), min_size=1, max_size=5)
TOKENIZER_EDGE_CASES = [
    "a" * 3001,
    " " * 333 + "x",
    "=" * 97,
    "then" * 500,
    "<s> </s><unk> <|endoftext|> x",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module", params=[BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(BLOCKS)
@example(TOKENIZER_EDGE_CASES)
def test_counts_and_ids_without_dropout_match_sentencepiece(model, library, texts):
    assert count_block_tokens(model, texts).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]
    texts = [text.replace(SPACE_MARK, "") for text in texts]
    ids = model.encode(model.characters(texts))
    assert [ids[row].tolist() for row in range(len(texts))] == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(BLOCKS)
@example(TOKENIZER_EDGE_CASES)
@example(["it'", "s", "a ", "b", "!'s", " 's", "\n's's", "x'lle'd"])
def test_bpe_ids_match_huggingface_tokenizers(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected


@settings(deadline=None, max_examples=200)
@given(BLOCKS, st.sampled_from([0.1, 0.5, 1.0]))
@example(TOKENIZER_EDGE_CASES, 0.1)
def test_any_segmentation_decodes_to_original_text(model, library, texts, dropout):
    characters = model.characters(texts)
    ids = model.encode(
        characters, make_dropout_fn(characters, np.arange(len(texts)) << 50, dropout)
    )
    id_lists = pa.LargeListArray.from_arrays(ids.offsets, ids.values)
    assert decode_block(model, id_lists) == texts
    assert [library.decode(token_ids) for token_ids in id_lists.to_pylist()] == texts


def _reference_bpe_merge(symbols, start_offset, rules, should_skip):
    tokens = list(enumerate(symbols, start_offset))
    while True:
        candidates = [
            (*rules[left, right], position, i)
            for i, ((_, left), (position, right)) in enumerate(zip(tokens, tokens[1:]))
            if (left, right) in rules
        ]
        for _, merged, position, i in sorted(
            candidates, key=lambda entry: (entry[0], entry[2])
        ):
            if not should_skip(np.array([position]), np.array([merged]))[0]:
                tokens[i : i + 2] = [(tokens[i][0], merged)]
                break
        else:
            return [symbol for _, symbol in tokens]


@pytest.mark.parametrize("dropout", [0, 0.3])
def test_merges_match_reference_for_short_and_long_pretokens(dropout):
    rng = random.Random(0)
    rules = {
        (rng.randrange(n), rng.randrange(3)): (rng.randrange(6), n)
        for n in range(3, 30)
    }
    rules |= {(0, 0): (2, 30), (0, 1): (2, 3), (1, 2): (4, 4), (2, 3): (0, 5)}
    lengths = np.array([0, 1, 2, 5, 30, 96, 97, 200, 0, 7])
    pretokens = Ragged.of_lengths(
        np.array(rng.choices(range(3), k=lengths.sum())), lengths
    )
    should_skip = make_dropout_fn(pretokens, np.arange(len(pretokens)) << 50, dropout)
    merge_table = MergeRules(
        (*pair, merged, rank) for pair, (rank, merged) in rules.items()
    )
    merged = merge_table.apply(pretokens, should_skip)
    tokens = Ragged(merged, pretokens.offsets).keep(merged != DELETED_ID)
    for row, start_offset in enumerate(pretokens.starts):
        assert tokens[row].tolist() == _reference_bpe_merge(
            pretokens[row].tolist(), start_offset, rules, should_skip
        )


def test_skipped_merge_fraction_matches_dropout_rate():
    characters = Ragged.of_lengths(np.zeros(100_000), np.array([100_000]))
    skipped = make_dropout_fn(characters, np.array([7]), 0.1)(
        np.arange(100_000), np.full(100_000, 300)
    )
    assert skipped.mean() == pytest.approx(0.1, abs=0.005)


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(
    spark, path, library
):
    text = corpora.generate_text(0, 80)
    docs_df = corpora.make_documents(spark, [(doc_id, text) for doc_id in range(4)])

    def collect_token_ids(df, **options):
        encoded_df = encode_pieces(df, path, **options).select("doc_id", "ids")
        return [tuple(ids) for _, ids in collect_sorted_rows(encoded_df)]

    assert collect_token_ids(docs_df) == collect_token_ids(docs_df.repartition(3))
    assert len({*collect_token_ids(docs_df), *collect_token_ids(docs_df, seed=1)}) == 8
    assert set(collect_token_ids(docs_df, dropout=0)) == {tuple(library.encode(text))}


def test_decode_skips_special_and_invalid_ids_and_replaces_partial_utf8(
    spark, path, library
):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE2>")
    ids_df = corpora.frame(
        spark, [([1, word_id, None, -5, 10**6, lead_byte_id, 2],)], "ids ARRAY<INT>"
    )
    assert decode_pieces(ids_df, path).first().decoded == "the\ufffd"


def test_counts_tokens_in_edge_case_rows(spark, path, library):
    counts_df = count_tokens(make_edge_case_documents(spark), path)
    expected = [len(library.encode(row[1] or "")) for row in EDGE_CASE_DOCUMENTS]
    assert [row.n_tokens for row in counts_df.select("n_tokens").collect()] == expected
    assert_preserves_other_columns(counts_df, "n_tokens")


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, path, library):
    # The malformed text is synthetic test data.
    counts_df = count_tokens(spark.sql("SELECT string(X'61FF62') AS text"), path)
    assert counts_df.select("n_tokens").first()[0] == len(library.encode("a\ufffdb"))


def test_edge_case_rows_round_trip(spark, path):
    result_df = decode_pieces(
        encode_pieces(make_edge_case_documents(spark), path), path
    )
    assert result_df.select("decoded").collect() == [
        (row[1],) for row in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_rows(result_df.filter("doc_id IN (4, 5)").select("ids")) == [
        (None,),
        ([],),
    ]
    assert_preserves_other_columns(result_df, "ids", "decoded")


def test_sample_corpus_token_counts_and_segmentations(spark, sample_dir, library):
    texts = corpora.read_texts(sample_dir)
    counts = dict(zip(texts, map(len, library.encode([*texts.values()]))))
    assert collect_sorted_rows(queries.document_token_counts(spark, sample_dir)) == [
        (doc_id, len(texts[doc_id].encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id in sorted(texts)
    ]
    sampled = queries.sampled_segmentations(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: library.decode(row["ids"]) for row in sampled} == texts
    assert all(row["lossless"] for row in sampled)
    assert sum(row["n_tokens"] for row in sampled) > 1.02 * sum(counts.values())
