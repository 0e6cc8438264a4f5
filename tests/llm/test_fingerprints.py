"""Tests that validate prefix hashes against direct string comparisons."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chirptally.llm import fingerprints
from chirptally.llm.fingerprints import PrefixHashes
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_preserves_other_columns,
    frame,
    make_edge_case_documents,
    generate_text,
)

TEXTS = st.text("a\0\U0010ffff", max_size=12)
PLACES = st.integers(0, 13)


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, PLACES, TEXTS, PLACES), min_size=1, max_size=6))
def test_common_extension_and_suffix_match_string_comparison(cases):
    left_texts, left_starts, right_texts, right_starts = map(list, zip(*cases))
    left_hashes = PrefixHashes(left_texts)
    right_hashes = PrefixHashes(right_texts)
    extension_lengths = left_hashes.common_extension(
        np.array(left_starts), right_hashes, np.array(right_starts)
    )
    assert extension_lengths.tolist() == [
        len(commonprefix([a[i:], b[j:]])) for a, i, b, j in cases
    ]
    expected_suffix_lengths = [
        len(commonprefix([a[::-1], b[::-1]])) for a, b in zip(left_texts, right_texts)
    ]
    assert left_hashes.common_suffix(right_hashes).tolist() == expected_suffix_lengths


def test_span_hash_is_independent_of_offset():
    span = "\U0010ffff" * 5000 + "end"
    starts = np.array([0, 1, 2047, 2048, 70_001])
    hashes = PrefixHashes(["x" * start + span + "y" for start in starts])
    assert len({*hashes.span_hashes(starts, len(span))}) == 1
    assert len({*hashes.span_hashes(starts, len(span) - np.arange(5))}) == 5


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(0, 2000)[:4096]
    variants = [
        text,
        text[:3072] + "x" * 1024,
        text[:2048],
        "x" * 1024 + text[1024:],
        text[::-1],
        "",
    ]
    variants += [f"{text[:2048]}X{text[2049:]}"]
    input_df = frame(
        spark, [(text, variant) for variant in variants], "text STRING, other STRING"
    )
    comparison_df = fingerprints.compare_texts(input_df, ["other"])
    fingerprints_df = comparison_df.select(
        "near_other", "fingerprint", "other_fingerprint"
    )
    result_rows = fingerprints.compare_fingerprints(
        fingerprints_df, "other_fingerprint", "fingerprint"
    ).collect()
    assert [row.near_other for row in result_rows] == [
        1,
        0.75,
        0.5,
        0.75,
        0,
        0,
        (2048 + 1792) / 4096,
    ]
    assert all(row.likeness == row.near_other for row in result_rows)
    assert comparison_df.select("other_prefix", "other_suffix").collect()[-1] == (
        2048,
        2047,
    )


def test_handles_null_and_invalid_arguments(spark):
    rows = [
        ("abcab", 3, "abd", 0),
        ("ab", None, "ab", 0),
        ("ab", -1, "ab", 0),
        (None, 0, "a", 9),
    ]
    rows += [(LONG_TEXT, 5, f"x{LONG_TEXT[5:-1]}!", 1)]
    input_df = frame(spark, rows, "a STRING, i LONG, b STRING, j LONG")
    extensions_df = fingerprints.compute_common_extensions(
        input_df, "a", "i", "b", "j"
    ).select("extension")
    assert [row.extension for row in extensions_df.collect()] == [
        2,
        0,
        0,
        0,
        len(LONG_TEXT) - 6,
    ]
    similarity_df = fingerprints.compare_fingerprints(input_df, "a", "b").select(
        "likeness"
    )
    assert similarity_df.collect() == [(None,)] * len(rows)


def test_fingerprints_edge_case_documents(spark):
    result = fingerprints.fingerprint_texts(make_edge_case_documents(spark))
    doc_fingerprints = [
        row.fingerprint for row in result.select("fingerprint").collect()
    ]
    texts = [row[1] or "" for row in EDGE_CASE_DOCUMENTS]
    assert [doc_fingerprints.index(fp) for fp in doc_fingerprints] == [
        texts.index(text) for text in texts
    ]
    assert {len(fp) for fp in doc_fingerprints} == {280}
    assert_preserves_other_columns(result, "fingerprint")
