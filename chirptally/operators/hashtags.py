"""Counting and ranking hashtags.

A hashtag is a token that starts with ``#``, exactly as written: ``#A``, ``#a`` and ``#a,`` differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, explode, expr

from chirptally.functions.text import is_hashtag, split_tokens
from chirptally.plans.ranking import rank_all, top_per_group


def explode_hashtags(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``hashtag`` occurrence in its ``text``."""
    tagged = df.filter("contains(text, '#')")
    return tagged.withColumn("hashtag", explode(split_tokens("text"))).filter(
        is_hashtag("hashtag")
    )


def count_hashtags(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``count`` of each ``hashtag``, grouped by ``keys``."""
    projected = df.select(*keys, "text")
    return (
        explode_hashtags(projected).groupBy(*projected.columns[:-1], "hashtag").count()
    )


def rank_hashtags(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``rank`` within ``group_cols`` by descending count, breaking ties by hashtag."""
    return rank_all(counts, group_cols, _hashtag_rank_order())


def top_hashtags(
    counts: DataFrame, limit: int, group_cols: Sequence[str] = ("window_start",)
) -> DataFrame:
    """Return the top ``limit`` hashtags per group with their ``rank``, breaking ties by hashtag."""
    return top_per_group(counts, group_cols, _hashtag_rank_order(), limit)


def get_current_top_hashtags(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return each window's current top hashtags from all of its top-N snapshots.

    Counts only increase, so a stale entry always ranks below those that displaced it.
    """
    latest = snapshots.groupBy("window_start", "hashtag").agg(
        expr("max(count) AS count")
    )
    return top_hashtags(latest, limit)


def sum_window_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum per-window counts by ``keys`` and hashtag; ``windows`` counts the windows summed."""
    return counts.groupBy(*keys, "hashtag").agg(
        expr("sum(count) AS count"), expr("count(1) AS windows")
    )


def sum_top_hashtags(counts: DataFrame, limit: int) -> DataFrame:
    """Sum only each window's top hashtags, adding their totals over all windows as ``full_count``."""
    full_counts = counts.groupBy("hashtag").agg(expr("sum(count) AS full_count"))
    return sum_window_counts(top_hashtags(counts, limit)).join(full_counts, "hashtag")


def to_sliding_windows(
    counts: DataFrame, step_seconds: int, num_steps: int
) -> DataFrame:
    """Roll up tumbling-window counts into sliding windows of ``num_steps`` steps.

    Only pre-aggregated counts are replicated across windows, not tweets, so the overlap is cheap.
    """
    earliest_start = f"window_start - {step_seconds * (num_steps - 1)}"
    window_starts = expr(
        f"explode(sequence({earliest_start}, window_start, {step_seconds}))"
    )
    exploded = counts.select(window_starts.alias("window_start"), "hashtag", "count")
    return exploded.groupBy("window_start", "hashtag").agg(expr("sum(count) AS count"))


def _hashtag_rank_order() -> list[Column]:
    return [desc("count"), asc("hashtag")]
