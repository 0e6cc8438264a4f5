"""Streaming join of replies to their parent tweets, regardless of arrival order."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_millis, unix_seconds

from chirptally.functions.times import HOUR
from chirptally.operators.lateness import with_event_time
from chirptally.operators.replies import compute_reply_delays
from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import FIELD_BYTES, stage
from chirptally.sources.stored import StoredTable, TimePartitionedTable
from chirptally.streaming.job import MicroBatchJob

# Each tweet is keyed by its own id, with a null ``reply_id``. Replies are also keyed by parent id.
_ENTRIES_SCHEMA = "bucket INT, parent_id BIGINT, reply_id BIGINT, event_ms BIGINT"

_NUM_BUCKETS = 64

# Largest IN list that Spark pushes down to the Parquet reader as individual values.
_SMALL_BUCKET_COUNT = 10

# Hourly partitions that need only a few buckets are scanned separately, up to this limit.
_MAX_SEPARATE_SCANS = 24


class ReplyPairs(MicroBatchJob):
    """Maintains reply-parent ``pairs`` whose event times are at most ``max_delay_seconds`` apart.

    A stream-stream join would require a watermark and would send all replies to a viral tweet to
    one task. Instead, ids and event times are stored by event hour and id hash bucket, and each
    batch reads only the hours and buckets that can contain a match for its tweets.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, max_delay_seconds: int
    ) -> None:
        super().__init__(spark, base_dir)
        self._max_delay_ms = max_delay_seconds * 1000
        event_seconds = unix_seconds(timestamp_millis("event_ms"))
        self._entries = TimePartitionedTable(
            spark, f"{base_dir}/posts", _ENTRIES_SCHEMA, None, event_seconds, "bucket"
        )
        self.pairs = StoredTable(
            spark,
            f"{base_dir}/pairs",
            "reply_id BIGINT, parent_id BIGINT, delay_ms BIGINT",
            _min_delay_per_pair,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        stack_expr = "stack(2, id, NULL, nullif(in_reply_to_status_id, id), id) AS (parent_id, reply_id)"
        entries = with_event_time(stream).selectExpr(stack_expr, "event_ms")
        bucket = expr(f"pmod(hash(parent_id), {_NUM_BUCKETS})")
        return entries.filter("parent_id IS NOT NULL").withColumn("bucket", bucket)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_entries = self._entries.read_load(self._entries.add(batch, batch_id))
        if not (buckets_by_hour := self._wanted_buckets(new_entries)):
            return
        parent_ids = new_entries.select("parent_id").distinct()
        size_bytes = new_entries.count() * FIELD_BYTES
        candidates = stage(
            join_lookup(
                self._read(buckets_by_hour),
                parent_ids,
                ["parent_id"],
                size_bytes,
                "semi",
            )
        ).frame
        replies = stage(candidates.filter("reply_id IS NOT NULL").drop("bucket"))
        posts = candidates.filter("reply_id IS NULL").selectExpr(
            "parent_id AS id", "event_ms"
        )
        self.pairs.add(
            compute_reply_delays(replies, posts, self._max_delay_ms), batch_id
        )

    def _wanted_buckets(self, new_entries: DataFrame) -> dict[int, set[int]]:
        """Return, per hour, the buckets that may hold replies to or parents of the new entries."""
        max_delay_ms = self._max_delay_ms
        time_ranges = new_entries.groupBy(self._entries.period_start, "bucket").agg(
            expr(f"min(event_ms - IF(reply_id IS NULL, 0, {max_delay_ms}))"),
            expr(f"max(event_ms + IF(reply_id IS NULL, {max_delay_ms}, 0))"),
        )
        buckets_by_hour = defaultdict(set)
        for _, bucket, first_ms, last_ms in time_ranges.collect():
            for hour in range(first_ms // 1000 // HOUR, last_ms // 1000 // HOUR + 1):
                buckets_by_hour[hour * HOUR].add(bucket)
        return buckets_by_hour

    def _read(self, buckets_by_hour: dict[int, set[int]]) -> DataFrame:
        selective_hours = sorted(
            hour
            for hour, buckets in buckets_by_hour.items()
            if len(buckets) <= _SMALL_BUCKET_COUNT
        )
        pushdown_hours = selective_hours[-_MAX_SEPARATE_SCANS:]
        scans = [
            self._entries.read_spans(
                (hour, hour) for hour in buckets_by_hour if hour not in pushdown_hours
            )
        ]
        for hour in pushdown_hours:
            bucket_filter = col("bucket").isin(*buckets_by_hour[hour])
            scans.append(self._entries.read_spans([(hour, hour)]).filter(bucket_filter))
        return reduce(lambda acc, df: acc.union(df), scans)


def _min_delay_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("reply_id", "parent_id").agg(expr("min(delay_ms) AS delay_ms"))
