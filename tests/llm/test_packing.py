"""Tests for sequence packing, using a greedy reference and pack/unpack round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chirptally.llm import packing
from chirptally.llm.inputs import BYTE_PAIR_TOKENIZER, resolve_tokenizer_path
from chirptally.llm.queries import packed_pieces
from tests.compare import collect_sorted_rows
from tests.llm import corpora


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def _pack(docs_df, sequence_length):
    pieces_df = packing.chunk_documents(
        docs_df, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER), sequence_length, end_id=0
    )
    return packing.pack_pieces(pieces_df, sequence_length)


def _sequence_lengths(packed_df):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_greedy_reference(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 24:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    plan = packing.shortest_pack_first(Counter(lengths), 24)
    planned_packs = [pattern for pattern, count in plan for _ in range(count)]
    assert sorted(map(sum, planned_packs)) == sorted(pack_sizes)
    assert sorted(length for pattern in planned_packs for length in pattern) == sorted(
        lengths
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**10 // length + length for length in range(1, 1025)}
    assert len(packing.shortest_pack_first(histogram, 1024)) <= 2 * 1024


def test_sequences_unpack_to_original_documents(spark, shuffling_spark, ids_of):
    rows = [
        (n, corpora.generate_text(n, n) if n % 3 else "the same") for n in range(90)
    ]
    packed_df = _pack(corpora.make_documents(spark, rows), 64)
    unpacked = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed_df, 64, pad_id=70_000).collect():
        ids, last_piece = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequence.pieces[-1],
        )
        assert len(ids) == 64 and set(ids[last_piece.offset + last_piece.length :]) <= {
            70_000
        }
        for piece in sequence.pieces:
            unpacked[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in rows:
        assert [
            token_id for _, ids in sorted(unpacked[doc_id].items()) for token_id in ids
        ] == ids_of(text)
    repacked_df = _pack(
        corpora.make_documents(shuffling_spark, rows[::-1]).repartition(3), 64
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_handles_edge_case_rows(spark, ids_of):
    packed_df = _pack(corpora.make_edge_case_documents(spark), 1024)
    expected = Counter(
        (row[0], len(ids_of(row[1]))) for row in corpora.EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(
            collect_sorted_rows(
                packed_df.filter("start = 0").select("doc_id", "doc_tokens")
            )
        )
        == expected
    )
    lengths = _sequence_lengths(packed_df)
    assert max(lengths) == 1024 and sum(lengths) == sum(
        n for _, n in expected.elements()
    )


def test_pieces_with_invalid_lengths_get_null_sequence_and_offset(spark):
    rows = [(1, 0, 4, "a"), (2, 0, 9, "b"), (3, 0, 0, "c"), (4, None, None, "d")]
    pieces_df = corpora.frame(
        spark, rows, "doc_id LONG, start LONG, length INT, rank STRING"
    )
    packed_df = packing.pack_pieces(pieces_df, 8).select(
        "rank", "sequence_id", "offset"
    )
    assert collect_sorted_rows(packed_df) == [
        ("a", 0, 0),
        *((name, None, None) for name in "bcd"),
    ]


def test_packs_sample_corpus_losslessly_with_little_padding(spark, sample_dir, ids_of):
    packed_df = packed_pieces(spark, sample_dir)
    expected = []
    for doc_id, text in sorted(corpora.read_texts(sample_dir).items()):
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
            )
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    lengths = _sequence_lengths(packed_df)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024
