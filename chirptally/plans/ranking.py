"""Ranking within groups of any size. ``order_by`` must define a total order with no ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from chirptally.plans.staging import stage


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("rank", row_number).filter(f"rank <= {limit}")
    return top_df.withColumn("rank", expr("bigint(rank)"))


def unique_top_per_group(
    df: DataFrame, group_cols: Sequence[str], name_col: str, score_col: str
) -> DataFrame:
    """Return the ``name_col`` with the highest ``score_col`` per group, omitting tied groups."""
    # Ascending and descending tie-breaks pick the same name only if there is no tie.
    top_df = df.groupBy(*group_cols).agg(
        expr(f"max_by({name_col}, struct({score_col}, {name_col})) AS {name_col}"),
        expr(f"min_by({name_col}, struct(-{score_col}, {name_col})) AS _rival"),
        expr(f"max({score_col}) AS {score_col}"),
    )
    return top_df.filter(f"{name_col} = _rival").drop("_rival")


def rank_all(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, or globally if ``group_cols`` is empty.

    A window function would sort a whole group in one task. Instead, a range sort splits large
    groups across partitions, and each partition's ranks are offset by the number of preceding
    rows in the group. Group keys must not be null.
    """
    sorted_df = df.orderBy(*group_cols, *order_by).withColumns(
        {"_run": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    # Materialize once so that both consumers below see the same partition and row IDs.
    staged_df = stage(sorted_df).frame
    partition_stats_df = staged_df.groupBy(*group_cols, "_run").agg(
        count("*").alias("rows"), F.min("_place").alias("first")
    )
    # For each group, this window sees at most one row per sort partition.
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("_run")
    )
    offsets_df = partition_stats_df.select(
        *group_cols,
        "_run",
        (cumulative_count + expr("1 - rows - first")).alias("_shift"),
    )
    joined_df = staged_df.join(offsets_df, [*group_cols, "_run"])
    return joined_df.select(*df.columns, expr("_place + _shift AS rank"))
