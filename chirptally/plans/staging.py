"""Materialization of intermediate results to shared storage.

Staging truncates the lineage, survives executor loss, lets several consumers share one
computation, and measures the result's size, which later determines whether it can be broadcast.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from chirptally.sources.folders import OwnFolder, create_scratch_folder

# In-memory size allowance per field, excluding variable-length content such as strings.
FIELD_BYTES = 16

# A result that fits in a few partitions of this size is coalesced on read, which avoids shuffles
# in small iterations. Larger results keep their file-based partitioning.
_MIN_TASK_BYTES = 4 << 20
_SMALL_TASK_COUNT = 8

_current_scope: ContextVar[list[OwnFolder] | None] = ContextVar(
    "staging_scope", default=None
)


@dataclass(frozen=True)
class StagedResult:
    """A materialized result. ``size`` bounds its in-memory bytes (infinite for nested schemas)."""

    frame: DataFrame
    rows: int
    size: float
    metrics: dict[str, Any]
    folder: OwnFolder

    def release(self) -> None:
        """Delete the staged files. ``frame`` must not be read afterwards."""
        self.folder.remove()


def stage(frame: DataFrame, **metrics: Column) -> StagedResult:
    """Write ``frame`` to Parquet and read it back, aggregating ``metrics`` during the write."""
    spark, schema = frame.sparkSession, frame.schema
    folder = create_scratch_folder(spark, "stage")
    if (scope := _current_scope.get()) is not None:
        scope.append(folder)
    observation = Observation()
    frame.observe(
        observation,
        expr("count(1) AS _rows"),
        expr(f"coalesce(sum({_row_bytes_sql(schema)}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).write.parquet(folder.path)
    observed_metrics = dict(observation.get)
    row_count = observed_metrics.pop("_rows")
    size_bytes = observed_metrics.pop("_bytes")
    staged_df = spark.read.schema(schema).parquet(folder.path)
    if not all(isinstance(field.dataType, AtomicType) for field in schema):
        size_bytes = math.inf
    elif (num_partitions := size_bytes // _MIN_TASK_BYTES + 1) < _SMALL_TASK_COUNT:
        staged_df = staged_df.coalesce(num_partitions)
    return StagedResult(staged_df, row_count, size_bytes, observed_metrics, folder)


def union_staged(results: Sequence[StagedResult]) -> DataFrame:
    """Union staged results with the same schema in one scan that keeps all their partitions."""
    first_df = results[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(r.folder.path for r in results)
    )


@contextmanager
def staging_scope() -> Iterator[Callable[[StagedResult], StagedResult]]:
    """Release results staged in this scope on exit, so that long jobs do not leak storage.

    Yields a function that retains a result beyond the scope.
    """
    parent_scope, folders = _current_scope.get(), []

    def retain(result: StagedResult) -> StagedResult:
        folders.remove(result.folder)
        if parent_scope is not None:
            parent_scope.append(result.folder)
        return result

    token = _current_scope.set(folders)
    try:
        yield retain
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Return the results of independent steps, run concurrently as small Spark jobs mostly wait."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]


def _row_bytes_sql(schema: StructType) -> str:
    length_exprs = [
        f"coalesce(octet_length(`{field.name}`), 0)"
        for field in schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    return " + ".join([f"{FIELD_BYTES * len(schema)}L", *length_exprs])
