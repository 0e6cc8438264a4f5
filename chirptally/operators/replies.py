"""Delays between tweets and their replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chirptally.plans.joins import join_lookup
from chirptally.plans.running import with_preceding_max
from chirptally.plans.staging import StagedResult, stage

_BLOCK_MS = 1 << 16


def compute_reply_delays(
    replies: StagedResult, posts: DataFrame, max_delay_ms: int
) -> DataFrame:
    """Return each reply's minimum delay after its parent post, within 0 to ``max_delay_ms``.

    ``replies`` has ``(reply_id, parent_id, event_ms)`` and ``posts`` has ``(id, event_ms)``.
    Duplicate deliveries of an id can have conflicting event times, but no many-to-many join is
    required: a reply only needs its parent's latest event time at or before its own.
    """
    parent_times = posts.selectExpr("id AS parent_id", "event_ms")
    parent_ids = replies.frame.select("parent_id").distinct()
    parent_times = join_lookup(
        parent_times, parent_ids, ["parent_id"], replies.size, "semi"
    )
    time_ranges = stage(
        parent_times.groupBy("parent_id").agg(
            expr("min(event_ms) AS earliest"), expr("max(event_ms) AS parent_ms")
        ),
        disputed=expr("count_if(earliest < parent_ms)"),
    )
    with_ranges = join_lookup(
        replies.frame, time_ranges.frame, ["parent_id"], time_ranges.size
    )
    matched = with_ranges.drop("earliest")
    if time_ranges.metrics["disputed"]:
        replies_in_range = with_ranges.filter(
            "earliest <= event_ms AND event_ms < parent_ms"
        )
        replies_in_range = stage(
            replies_in_range.select("reply_id", "parent_id", "event_ms")
        )
        if replies_in_range.rows:
            matched = matched.unionByName(
                _with_parent_time_as_of(replies_in_range, parent_times)
            )
    return (
        matched.withColumn("delay_ms", expr("event_ms - parent_ms"))
        .filter(f"delay_ms BETWEEN 0 AND {max_delay_ms}")
        .groupBy("reply_id", "parent_id")
        .agg(expr("min(delay_ms) AS delay_ms"))
    )


def _with_parent_time_as_of(
    replies: StagedResult, parent_times: DataFrame
) -> DataFrame:
    """Add ``parent_ms``, the parent's latest event time as of the reply, via a running maximum."""
    keys = ["parent_id", "event_ms"]
    reply_times = replies.frame.select(*keys)
    events = parent_times.withColumn("posted", col("event_ms")).unionByName(
        reply_times, allowMissingColumns=True
    )
    events = stage(events.groupBy(*keys).agg(expr("max(posted) AS posted")))
    as_of = with_preceding_max(
        events.frame, ["parent_id"], "event_ms", "posted", "before", [_BLOCK_MS]
    )
    lookup = as_of.selectExpr(*keys, "coalesce(posted, before) AS parent_ms")
    return join_lookup(replies.frame, lookup, keys, events.size)
