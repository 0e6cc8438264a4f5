"""Exact nearest neighbours from a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is divided into equal-frequency cells, and a vector is quantised to its cell indices,
one byte per dimension. A search scans only these to compute lower and upper bounds on every row's
distance. It then reads exact vectors in order of their lower bound, until the next bound shows
that the k-th result cannot change. This typically reads little more than k vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from chirptally.llm.arrays import Ragged
from chirptally.llm.batches import with_arrow_columns
from chirptally.plans.columns import quoted
from chirptally.plans.ranking import top_per_group
from chirptally.plans.staging import stage

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# A task pairs one block of rows with one block of queries, each of about this many components.
BLOCK_COMPONENTS = 1 << 20

_BOUNDS_BATCH_SIZE = 1 << 19

# Cells are widened by this relative tolerance to absorb floating-point error in the bounds.
_BOUND_TOLERANCE = 1e-6

_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class ApproximationFile:
    """Rows ``(id, vector, cells)``. Cell ``c`` of dimension ``d`` starts at ``marks[d, c]``."""

    rows: DataFrame
    size: int
    marks: np.ndarray


def build_vector_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cells: int = 256,
) -> ApproximationFile:
    """Fit a quantisation grid to all valid rows and index them.

    A row is dropped if its id or vector is null, or if a component is null or not finite. Rows are
    deduplicated by id, keeping the minimum vector. Short vectors are padded with zeros.
    """
    if not 2 <= cells <= 256:
        raise ValueError("cells must be between 2 and 256")
    valid_vectors = stage(_clean_vectors(vectors, id_col, vector_col))
    quantiles = [cell / cells for cell in range(1, cells)]
    # Extend the outer cells to include zero, so that they cover the padding of short vectors.
    grid = (
        valid_vectors.frame.select(posexplode(col("vector").cast("array<double>")))
        .groupBy("pos")
        .agg(
            concat(
                array(least(F.min("col"), lit(0.0))),
                percentile_approx("col", quantiles, 4 * cells),
                array(greatest(F.max("col"), lit(0.0))),
            )
        )
    )
    marks = np.array([row[1] for row in sorted(grid.collect())], float).reshape(
        -1, cells + 1
    )

    def quantise(batch: pa.Array) -> list[pa.Array]:
        values = _to_matrix(batch, len(marks))
        codes = np.zeros(values.shape, np.uint8)
        for dimension, edges in enumerate(marks):
            codes[:, dimension] = np.searchsorted(
                edges[1:-1], values[:, dimension], "right"
            )
        return [
            Ragged.of_lengths(
                codes.ravel(), np.full(len(batch), len(marks))
            ).to_binary()
        ]

    rows = with_arrow_columns(
        valid_vectors.frame, [col("vector")], quantise, "cells BINARY"
    )
    return ApproximationFile(rows, valid_vectors.rows, marks)


def find_nearest_neighbours(
    index: ApproximationFile,
    queries: DataFrame,
    k: int = 10,
    metric: str = INNER_PRODUCT,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``(query_id, rank, <id_col>, score)``.

    Rows are ranked by highest inner product, or by lowest squared distance with ``EUCLIDEAN``. Ties
    go to the smaller id, which is an integer. Integer vectors give exact integer scores, clamped to
    the range of a long. Queries are filtered and deduplicated in the same way as indexed rows.

    Neither side is broadcast or collected, and a task returns at most ``k`` rows per query.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"need k of 1 or more and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    valid_queries = stage(
        _clean_vectors(queries, id_col, vector_col), width=F.max(F.size("vector"))
    )
    width = max(len(index.marks), valid_queries.metrics["width"] or 0)
    marks = np.pad(index.marks, ((0, width - len(index.marks)), (0, 0)))
    integral = _is_integral(index.rows, "vector") and _is_integral(
        valid_queries.frame, "vector"
    )
    dtype = np.int64 if integral else np.float64
    sign = 1 if metric == EUCLIDEAN else -1

    def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        block = _IndexBlock(index_table, marks, metric, dtype)
        query_ids = query_table["id"].to_numpy()
        query_vectors = _to_matrix(
            query_table["vector"].combine_chunks(), width
        ).astype(dtype)
        results = list(
            block.search(query_vectors, query_ids if exclude_own_id else None, k)
        )
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(ids) for ids, _ in results]),
                "id": np.concatenate(
                    [np.zeros(0, np.int64), *(ids for ids, _ in results)]
                ),
                "cost": np.concatenate(
                    [np.zeros(0, dtype), *(costs for _, costs in results)]
                ),
            }
        )

    row_blocks, query_blocks = (
        max(math.ceil(count * max(width, 1) / block_components), 1)
        for count in (index.size, valid_queries.rows)
    )
    index_df = _partition_and_replicate(
        index.rows, "row_block", row_blocks, "query_block", query_blocks
    )
    query_df = _partition_and_replicate(
        valid_queries.frame, "query_block", query_blocks, "row_block", row_blocks
    )
    tile_keys = ["row_block", "query_block"]
    candidates = (
        index_df.groupBy(*tile_keys)
        .cogroup(query_df.groupBy(*tile_keys))
        .applyInArrow(
            search_tile,
            f"query_id LONG, id LONG, cost {'LONG' if integral else 'DOUBLE'}",
        )
    )
    return top_per_group(candidates, ["query_id"], ["cost", "id"], k).select(
        "query_id",
        col("rank").cast("int"),
        col("id").alias(id_col),
        (sign * col("cost")).alias("score"),
    )


class _IndexBlock:
    """One block of the index. A *cost* is a squared distance or a negated inner product."""

    def __init__(
        self, table: pa.Table, marks: np.ndarray, metric: str, kind: type
    ) -> None:
        self._ids = table["id"].to_numpy()
        self._vectors = table["vector"].combine_chunks()
        self._metric, self._kind = metric, kind
        cells = _pad_rows(Ragged.of_bytes(table["cells"].combine_chunks()), len(marks))
        low, high = marks[:, :-1], marks[:, 1:]
        dimensions = np.arange(len(marks))
        self._centres = (low / 2 + high / 2)[dimensions, cells]
        self._reaches = (
            high / 2 - low / 2 + _BOUND_TOLERANCE * (abs(low) + abs(high))
        )[dimensions, cells]
        self._squares = np.square(self._centres).sum(axis=1)
        self._radii = np.linalg.norm(self._reaches, axis=1)

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and costs of each query's top ``k`` rows."""
        batch_size = max(_BOUNDS_BATCH_SIZE // max(len(self._ids), 1), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            for i, (query, lower, upper) in enumerate(
                zip(batch, *self._bounds(batch)), start
            ):
                # Use the (k + 1)-th upper bound, since the query's own row may be in the top k.
                threshold = np.partition(upper, k)[k] if len(upper) > k else np.inf
                rows = np.flatnonzero(lower <= threshold)
                if excluded_ids is not None:
                    rows = rows[self._ids[rows] != excluded_ids[i]]
                rows = rows[np.argsort(lower[rows])]
                yield self._refine(query, rows, lower[rows], k)

    def _bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cost of any point in each row's cell."""
        queries = queries.astype(float)
        products = queries @ self._centres.T
        if self._metric == INNER_PRODUCT:
            margin = abs(queries) @ self._reaches.T
            lower = -products - margin
            upper = margin - products
        else:
            squared_norms = np.square(queries).sum(axis=1, keepdims=True)
            distance = np.sqrt(
                np.maximum(squared_norms - 2 * products + self._squares, 0)
            )
            margin = self._radii + _BOUND_TOLERANCE * np.sqrt(squared_norms)
            lower = np.square(np.maximum(distance - margin, 0))
            upper = np.square(distance + margin)
        if self._kind is np.int64:
            return np.minimum(lower, _MAX_SCORE), np.maximum(upper, -_MAX_SCORE)
        return lower, upper

    def _refine(
        self, query: np.ndarray, rows: np.ndarray, lower: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact costs in growing batches, in ``lower`` order, until the top k is final."""
        ids = self._ids[:0]
        costs = np.zeros(0, self._kind)
        offset = 0
        end = len(rows)
        while offset < end:
            batch = rows[offset : min(max(2 * offset, k), end)]
            ids = np.append(ids, self._ids[batch])
            costs = np.append(costs, self._exact_costs(query, batch))
            top_k = np.lexsort((ids, costs))[:k]
            ids = ids[top_k]
            costs = costs[top_k]
            offset = offset + len(batch)
            if len(top_k) == k:
                end = np.searchsorted(lower, float(costs[-1]), "right")
        return ids, costs

    def _exact_costs(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        vectors = _to_matrix(self._vectors.take(rows), len(query)).astype(self._kind)
        max_magnitude = sum(
            abs(side.astype(float)).max(initial=0) for side in (vectors, query)
        )
        may_overflow = (
            self._kind is np.int64 and max_magnitude**2 * len(query) >= _MAX_SCORE / 2
        )
        if may_overflow:
            vectors, query = vectors.astype(object), query.astype(object)
        euclidean = self._metric == EUCLIDEAN
        costs = (
            np.square(vectors - query).sum(axis=1) if euclidean else -(vectors @ query)
        )
        return (
            costs.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
            if may_overflow
            else costs
        )


def _clean_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    input_df = vectors.select(
        col(quoted(id_col)).cast("long").alias("id"),
        col(quoted(vector_col)).alias("vector"),
    )
    vector_type = "array<long>" if _is_integral(input_df, "vector") else "array<double>"
    all_finite = "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    valid_df = input_df.filter(f"id IS NOT NULL AND {all_finite}")
    return valid_df.groupBy("id").agg(F.min("vector").cast(vector_type).alias("vector"))


def _is_integral(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType.elementType, IntegralType)


def _partition_and_replicate(
    df: DataFrame, block_col: str, blocks: int, other_col: str, other_blocks: int
) -> DataFrame:
    """Hash-partition rows into ``blocks`` and replicate them for every block of the other side."""
    partitioned = df.withColumn(
        block_col, pmod(xxhash64("id"), lit(blocks)).cast("int")
    )
    return partitioned.withColumn(
        other_col, explode(sequence(lit(0), lit(other_blocks - 1)))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return _pad_rows(Ragged.of_lists(vectors), width)


def _pad_rows(rows: Ragged, width: int) -> np.ndarray:
    if len(rows.values) == len(rows) * width:
        return rows.values.reshape(len(rows), width)
    matrix = np.zeros((len(rows), width), rows.values.dtype)
    matrix[rows.owners(), rows.places()] = rows.values
    return matrix
