"""Tests for vector approximation file (VA-file) nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from chirptally.llm import vector_search
from chirptally.llm.vector_search import EUCLIDEAN, INNER_PRODUCT
from tests.compare import collect_sorted_rows
from tests.llm.corpora import frame, with_clashing_columns

INTEGERS = "vec_id LONG, embedding ARRAY<LONG>"
FLOATS = "vec_id LONG, embedding ARRAY<DOUBLE>"


def _search(vectors_df, queries_df, cells=256, **options):
    index = vector_search.build_vector_index(vectors_df, cells=cells)
    return collect_sorted_rows(
        vector_search.find_nearest_neighbours(index, queries_df, **options)
    )


def _brute_force(rows, queries, k, metric):
    sign = 1 if metric == EUCLIDEAN else -1
    neighbours = []
    for query_id, query in queries:
        costs = sorted(
            (
                sum(
                    (a - b) ** 2 if sign > 0 else -a * b for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, sign * cost)
            for rank, (cost, vec_id) in enumerate(costs[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(("metric", "cells"), [(INNER_PRODUCT, 4), (EUCLIDEAN, 256)])
def test_multi_block_search_matches_brute_force_with_ties_and_duplicates(
    spark, metric, cells
):
    vectors = np.random.default_rng(0).integers(-4, 5, (600, 6))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    vectors_df = frame(spark, rows, INTEGERS)
    queries_df = frame(spark, rows[::5], INTEGERS)
    actual = _search(
        vectors_df, queries_df, cells, k=7, metric=metric, block_components=500
    )
    assert actual == _brute_force(rows, rows[::5], 7, metric)


def test_pruning_limits_exact_vector_reads(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    index = vector_search.build_vector_index(
        frame(spark, [*enumerate(vectors.tolist())], FLOATS)
    )
    block = vector_search._IndexBlock(
        index.rows.toArrow(), index.marks, INNER_PRODUCT, np.float64
    )
    original_exact_costs = block._exact_costs
    rows_read = []
    monkeypatch.setattr(
        block,
        "_exact_costs",
        lambda q, rows: rows_read.extend(rows) or original_exact_costs(q, rows),
    )
    for query, (ids, _) in zip(vectors, block.search(vectors[:20], None, 10)):
        assert ids.tolist() == np.argsort(-vectors @ query)[:10].tolist()
    assert len(rows_read) < 20 * 60


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [1.0, 1.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = with_clashing_columns(frame(spark, rows, FLOATS))
    actual = _search(vectors_df, vectors_df.filter("vec_id IN (0, 4, 6)"))
    assert actual == [(0, 1, 1, 3.0), (0, 2, 3, 3.0), (0, 3, 2, 0.0)]


def test_scores_are_exact_beyond_double_precision_and_saturate_at_max_long(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 0]),
        (2, [2**30, 1]),
        (3, [2**40, 0]),
        (4, [2**62, 0]),
    ]
    vectors_df = frame(spark, rows, INTEGERS)
    assert _search(vectors_df, vectors_df.filter("vec_id = 0"), k=3) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 4, 2**63 - 1),
        (0, 3, 2, 2**60 + 1),
    ]
