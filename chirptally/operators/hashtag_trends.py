"""Hashtag trends, lifecycles and milestones.

Uses are pre-aggregated by window, so even a heavily skewed hashtag has only one row per window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, zeroifnull

from chirptally.functions.times import arrival_window
from chirptally.operators.hashtags import explode_hashtags
from chirptally.plans.ranking import top_per_group

# Every power of ten, starting at 10, that fits in a 64-bit count.
MILESTONES = tuple(10**power for power in range(1, 19))


def get_trending_hashtags(
    counts: DataFrame, lookback_seconds: int, min_count: int, limit: int
) -> DataFrame:
    """Return each window's top trending hashtags by ``score = count / (previous + 1)``."""
    window_spec = Window.partitionBy("hashtag").orderBy("window_start")
    previous_count = F.sum("count").over(
        window_spec.rangeBetween(-lookback_seconds, -1)
    )
    scored = (
        counts.withColumn("previous", zeroifnull(previous_count))
        .filter(f"count >= {min_count}")
        .withColumn("score", expr("count / (previous + 1)"))
    )
    order = [desc("score"), desc("count"), asc("hashtag")]
    return top_per_group(scored, ["window_start"], order, limit)


def compute_lifecycles(tweets: DataFrame, window_seconds: int) -> DataFrame:
    """Return each hashtag's first, last and peak windows, and its first user.

    ``half_window`` is the first window in which the running count reaches half of the total.
    """
    occurrences = explode_hashtags(
        tweets.select(arrival_window(window_seconds), "received_at", "user_id", "text")
    )
    per_window = occurrences.groupBy("hashtag", "window_start").agg(
        expr("count(1) AS uses"),
        expr("min(IF(user_id IS NULL, NULL, struct(received_at, user_id))) AS opener"),
    )
    window_spec = Window.partitionBy("hashtag")
    running_totals = per_window.withColumns(
        {
            "so_far": F.sum("uses").over(window_spec.orderBy("window_start")),
            "total": F.sum("uses").over(window_spec),
        }
    )
    return running_totals.groupBy("hashtag").agg(
        expr("sum(uses) AS count"),
        expr("min(window_start) AS first_window"),
        expr("max(window_start) AS last_window"),
        expr("max_by(window_start, struct(uses, -window_start)) AS peak_window"),
        expr("max(uses) AS peak_count"),
        expr("min(IF(2 * so_far >= total, window_start, NULL)) AS half_window"),
        expr("min(opener).user_id AS first_user_id"),
    )


def find_milestones(recent_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Find the milestones that hashtags reach in the windows of ``recent_counts``.

    ``recent_counts`` must hold all per-window counts from some window onward, and ``totals`` the
    all-time counts. Running totals are computed backward from ``totals``, so older windows are
    not needed.
    """
    eligible = totals.filter(f"count >= {MILESTONES[0]}").selectExpr(
        "hashtag", "count AS overall"
    )
    newest_first = Window.partitionBy("hashtag").orderBy(desc("window_start"))
    return (
        recent_counts.join(eligible, "hashtag")
        .withColumn("before", col("overall") - F.sum("count").over(newest_first))
        .selectExpr(
            "hashtag",
            f"explode(array({', '.join(f'{value}L' for value in MILESTONES)})) AS milestone",
            "window_start",
            "before",
            "before + count AS total",
        )
        .filter("before < milestone AND milestone <= total")
        .drop("before")
    )
