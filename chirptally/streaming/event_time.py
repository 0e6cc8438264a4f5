"""Event-time windowed counts that are deterministic across replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, timestamp_millis, window

from chirptally.functions.text import is_hashtag, split_tokens
from chirptally.functions.times import DAY, event_ms, event_window
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import count_hashtags
from chirptally.operators.lateness import with_event_time
from chirptally.operators.mentions import count_mentions
from chirptally.sources.stored import StoredTable, TimePartitionedTable, sum_by
from chirptally.streaming.job import MicroBatchJob

HASHTAG_COUNTS_SCHEMA = "window_start BIGINT, hashtag STRING, count BIGINT"
MENTION_COUNTS_SCHEMA = "window_start BIGINT, entity STRING, mentions BIGINT"
_QUARANTINE_SCHEMA = (
    "id BIGINT, received_at TIMESTAMP, event_ms BIGINT, text STRING, reason STRING"
)


def watermarked_hashtag_counts(
    tweets: DataFrame, window_seconds: int, delay_seconds: int
) -> DataFrame:
    """Return a watermarked stream of hashtag counts for the caller to write to a sink.

    In append mode each window is emitted once, when event time reaches ``delay_seconds`` past its
    end, and tweets that arrive for it afterwards are dropped. :class:`HashtagCounts` keeps them.
    """
    events = with_event_time(tweets).select(
        timestamp_millis("event_ms").alias("written"), "text"
    )
    # Do not filter the text before tokenizing it: Spark would push that filter below the
    # watermark, and tweets without hashtags would no longer advance it.
    return (
        events.withWatermark("written", f"{delay_seconds} seconds")
        .withColumn("hashtag", explode(split_tokens("text")))
        .filter(is_hashtag("hashtag"))
        .groupBy(window("written", f"{window_seconds} seconds"), "hashtag")
        .count()
        .selectExpr("unix_seconds(window.start) AS window_start", "hashtag", "count")
    )


class HashtagCounts(MicroBatchJob):
    """Maintains hashtag ``counts`` per window. Tweets without an event time are skipped."""

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int) -> None:
        super().__init__(spark, folder)
        self._window_seconds = window_seconds
        merge = sum_by("window_start", "hashtag")
        self.counts = TimePartitionedTable(
            spark, f"{folder}/counts", HASHTAG_COUNTS_SCHEMA, merge, period=DAY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_event_time(stream).select(
            event_window(self._window_seconds), "text"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(count_hashtags(batch, "window_start"), batch_id)


class MentionCounts(MicroBatchJob):
    """Maintains mention ``counts`` per window. Tweets without an event time are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: EntityDictionary,
        window_seconds: int,
    ) -> None:
        super().__init__(spark, folder)
        self._dictionary = dictionary
        self._window_seconds = window_seconds
        merge = sum_by("window_start", "entity")
        self.counts = TimePartitionedTable(
            spark, f"{folder}/counts", MENTION_COUNTS_SCHEMA, merge, period=DAY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_event_time(stream).select(
            event_window(self._window_seconds), "text"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(
            count_mentions(batch, self._dictionary, "window_start"), batch_id
        )


class ClosedWindows(MentionCounts):
    """Maintains mention counts that are finalized ``grace_seconds`` after their window ends.

    Late tweets and those without an event time are quarantined in ``set_aside``. Lateness is based
    on each row's arrival time, not on a watermark, so it does not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: EntityDictionary,
        window_seconds: int,
        grace_seconds: int,
    ) -> None:
        super().__init__(spark, folder, dictionary, window_seconds)
        self._grace_seconds = grace_seconds
        self.set_aside = StoredTable(spark, f"{folder}/set_aside", _QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.select(
            "id", "received_at", event_ms().alias("event_ms"), "text"
        )
        cutoff_expr = f"window_start + {self._window_seconds + self._grace_seconds}"
        reason_expr = f"""CASE
            WHEN event_ms IS NULL THEN 'no_time'
            WHEN unix_seconds(received_at) >= {cutoff_expr} THEN 'late'
        END AS reason"""
        return events.select("*", event_window(self._window_seconds)).selectExpr(
            "*", reason_expr
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.set_aside.add(batch.filter("reason IS NOT NULL"), batch_id)
        super().store(batch.filter("reason IS NULL"), batch_id)

    def with_late_mentions(self) -> DataFrame:
        """Return the final counts alongside the ``late_mentions`` excluded from them."""
        late_tweets = self.set_aside.read().filter("reason = 'late'")
        late_counts = count_mentions(
            late_tweets, self._dictionary, event_window(self._window_seconds)
        )
        on_time_counts = self.counts.read().withColumn("late_mentions", lit(0))
        combined = on_time_counts.union(
            late_counts.selectExpr("window_start", "entity", "0", "mentions")
        )
        return sum_by("window_start", "entity")(combined)
