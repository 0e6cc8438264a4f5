"""Cumulative and trailing aggregates over an integer position, computed in independent blocks.

A plain window function processes a key's whole series in one task. A block spans a fixed number
of positions, so with one row per key and position its size is bounded regardless of the data.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    zeroifnull,
)

from chirptally.functions.times import floor_to

# Block size for trailing aggregates, as a multiple of the lookback length.
_BLOCK_SIZE_FACTOR = 64


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[int],
) -> DataFrame:
    """Add ``output_col``, the per-key sum of ``value_col`` over strictly earlier positions, or 0.

    ``block_sizes`` must be ascending, each a multiple of the previous one. Each size adds another
    scan of ``df``, so it should be cheap to compute.
    """

    def add_null_safe(within_block: Column, preceding_blocks: Column) -> Column:
        return zeroifnull(within_block) + zeroifnull(preceding_blocks)

    return _earlier(
        df, keys, position_col, value_col, output_col, block_sizes, F.sum, add_null_safe
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[int],
) -> DataFrame:
    """Like :func:`with_preceding_sum`, but add the maximum preceding value, or null if none."""
    return _earlier(
        df, keys, position_col, value_col, output_col, block_sizes, F.max, greatest
    )


def _earlier(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[int],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate preceding rows within each block, then combine with all preceding blocks."""
    preceding_window = Window.orderBy(position_col).rangeBetween(
        Window.unboundedPreceding, -1
    )
    if not block_sizes:
        # Base case: the input has been reduced to one row per key and largest block.
        return df.withColumn(
            output_col, aggregate(value_col).over(preceding_window.partitionBy(*keys))
        )
    block_col = f"_block{len(block_sizes)}"
    carry_col = f"_carried{len(block_sizes)}"
    blocked_df = df.withColumn(block_col, floor_to(position_col, block_sizes[0]))
    block_totals_df = blocked_df.groupBy(*keys, block_col).agg(
        aggregate(value_col).alias(value_col)
    )
    carry_df = _earlier(
        block_totals_df,
        keys,
        block_col,
        value_col,
        carry_col,
        block_sizes[1:],
        aggregate,
        combine,
    )
    return (
        blocked_df.withColumn(
            output_col,
            aggregate(value_col).over(preceding_window.partitionBy(*keys, block_col)),
        )
        .join(carry_df.drop(value_col), [*keys, block_col])
        .select(*df.columns, combine(col(output_col), col(carry_col)).alias(output_col))
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add per-key ``aggregates`` over the ``lookback`` positions strictly before each row.

    Rows near the end of a block are replicated into the next, so each block is self-contained.
    """
    block_size = lookback * _BLOCK_SIZE_FACTOR
    current_block = floor_to(position_col, block_size)
    overlap_block = floor_to(col(position_col) + lookback, block_size)
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rangeBetween(-lookback, -1)
    )
    return (
        df.withColumn(
            "_block", explode(array_distinct(array(current_block, overlap_block)))
        )
        .withColumns(
            {name: column.over(trailing_window) for name, column in aggregates.items()}
        )
        .filter(col("_block") == current_block)
        .drop("_block")
    )
