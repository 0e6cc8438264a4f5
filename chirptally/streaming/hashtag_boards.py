"""Leaderboards and alerts updated incrementally from streaming hashtag counts.

Each batch recomputes only the results its windows affect, without reading older counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from chirptally.functions.times import arrival_window
from chirptally.operators.hashtag_trends import find_milestones
from chirptally.operators.hashtags import (
    count_hashtags,
    get_current_top_hashtags,
    explode_hashtags,
    to_sliding_windows,
    top_hashtags,
)
from chirptally.plans.ranking import top_per_group
from chirptally.plans.staging import stage
from chirptally.sources.stored import (
    StoredTable,
    TimePartitionedTable,
    sum_by,
    in_any_range,
)
from chirptally.streaming.event_time import HASHTAG_COUNTS_SCHEMA
from chirptally.streaming.job import MicroBatchJob

_merge_counts = sum_by("window_start", "hashtag")


class SlidingLeaderboard(MicroBatchJob):
    """Maintains the top hashtags per window of ``num_steps`` steps, sliding by ``step_seconds``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step_seconds: int,
        num_steps: int,
        limit: int,
    ) -> None:
        super().__init__(spark, folder)
        self._step_seconds = step_seconds
        self._steps = num_steps
        self._limit = limit
        self.counts = TimePartitionedTable(
            spark, f"{folder}/counts", HASHTAG_COUNTS_SCHEMA, _merge_counts
        )
        self.leaderboard = StoredTable(
            spark,
            f"{folder}/leaderboard",
            f"{HASHTAG_COUNTS_SCHEMA}, rank BIGINT",
            lambda rankings: get_current_top_hashtags(rankings, limit),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(arrival_window(self._step_seconds), "text")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        load = self.counts.add(count_hashtags(batch, "window_start"), batch_id)
        if not (batch_ranges := self.counts.spans_of(self.counts.read_load(load))):
            return
        overlap_seconds = self._step_seconds * (self._steps - 1)
        is_affected = in_any_range(
            (lower - overlap_seconds, upper) for lower, upper in batch_ranges
        )
        read_ranges = [
            (lower - overlap_seconds, upper + overlap_seconds)
            for lower, upper in batch_ranges
        ]
        step_counts = self.counts.read_spans(read_ranges).filter(
            in_any_range(read_ranges)
        )
        window_counts = to_sliding_windows(step_counts, self._step_seconds, self._steps)
        self.leaderboard.add(
            top_hashtags(window_counts.filter(is_affected), self._limit), batch_id
        )


class HashtagMilestones(MicroBatchJob):
    """Maintains one row in ``alerts`` for each power of ten that a hashtag's total reaches.

    Running totals are kept in Spark's state store, so a batch sees only those of its own hashtags.
    """

    keeps_state = True
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int) -> None:
        super().__init__(spark, folder)
        self._window_seconds = window_seconds
        self.counts = TimePartitionedTable(
            spark, f"{folder}/counts", HASHTAG_COUNTS_SCHEMA, _merge_counts
        )
        schema = "hashtag STRING, milestone BIGINT, window_start BIGINT, total BIGINT"
        self.alerts = StoredTable(spark, f"{folder}/alerts", schema, _merge_alerts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union hashtag occurrences with their running totals, which have a null window."""
        texts = stream.select(arrival_window(self._window_seconds), "text")
        occurrences = explode_hashtags(texts).selectExpr(
            "window_start", "hashtag", "1L AS count"
        )
        return occurrences.unionByName(
            occurrences.groupBy("hashtag").count(), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        staged_counts = stage(_merge_counts(batch), first=F.min("window_start"))
        if (first_window := staged_counts.metrics["first"]) is None:
            return
        load = self.counts.add(
            staged_counts.frame.filter("window_start IS NOT NULL"), batch_id
        )
        first_period = self.counts.periods(load)[0]
        recent_counts = self.counts.read_spans(
            (p, p) for p in self.counts.periods() if p >= first_period
        )
        totals = staged_counts.frame.filter("window_start IS NULL")
        self.alerts.add(
            find_milestones(
                recent_counts.filter(f"window_start >= {first_window}"), totals
            ),
            batch_id,
        )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts per hashtag and milestone by earliest window, then highest total.

    New rows can only move an alert to an earlier window or raise its total in the same window.
    """
    order_by = ["window_start", desc("total")]
    return top_per_group(alerts, ["hashtag", "milestone"], order_by, limit=1).drop(
        "rank"
    )
