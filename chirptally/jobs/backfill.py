"""Mention counts by event time, updated incrementally as tweets are loaded by arrival hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chirptally.functions.times import HOUR, arrival_window, event_window
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.lateness import with_event_time
from chirptally.operators.mentions import count_mentions
from chirptally.sources.stored import StoredTable

_SCHEMA = "window_start BIGINT, entity STRING, load_hour BIGINT, mentions BIGINT"


def _deduplicate_load_counts(shares: DataFrame) -> DataFrame:
    by_load = shares.groupBy("window_start", "entity", "load_hour")
    return by_load.agg(expr("max(mentions) AS mentions"))


class BackfilledCounts:
    """A count table that records each hourly load's contribution to each event-time window.

    A late-arriving tweet updates only its own window. Loads may be applied in any order, and
    reapplying one, even after its hour is complete, does not double count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: EntityDictionary,
        window_seconds: int,
    ) -> None:
        self._dictionary = dictionary
        self._window_seconds = window_seconds
        self.table = StoredTable(
            spark, f"{folder}/counts", _SCHEMA, _deduplicate_load_counts
        )

    def apply(self, tweets: DataFrame) -> None:
        """Merge one or more loads. ``tweets`` must hold all rows so far for each hour it covers."""
        group_keys = event_window(self._window_seconds), arrival_window(
            HOUR, "load_hour"
        )
        load_counts = count_mentions(
            with_event_time(tweets), self._dictionary, *group_keys
        )
        self.table.add(load_counts, self.table.next_load())

    def counts(self) -> DataFrame:
        """Return total mentions, first-load mentions and the load count per window and entity."""
        by_window = self.table.read().groupBy("window_start", "entity")
        return by_window.agg(
            expr("sum(mentions) AS mentions"),
            expr("min_by(mentions, load_hour) AS first_mentions"),
            expr("count(1) AS loads"),
        )
