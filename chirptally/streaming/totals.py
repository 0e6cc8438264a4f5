"""Running totals over a stream's lifetime, either exact or approximated in bounded space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chirptally.operators import sketches
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import explode_hashtags
from chirptally.sources.folders import OwnFolder
from chirptally.sources.stored import StoredTable
from chirptally.streaming.job import MicroBatchJob

# A job retains this many of its summaries, since readers may have already listed an older one.
_RETAINED_SUMMARIES = 32


def _merge_totals(totals: DataFrame) -> DataFrame:
    """Return the latest total per kind and name, which is the maximum since totals only grow."""
    return totals.groupBy("kind", "name").agg(expr("max(total) AS total"))


class RunningTotals(MicroBatchJob):
    """Maintains exact hashtag and mention totals in Spark's state store and persists updates."""

    keeps_state = True
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, base_dir: str, dictionary: EntityDictionary
    ) -> None:
        super().__init__(spark, base_dir)
        self._dictionary = dictionary
        schema = "kind STRING, name STRING, total BIGINT"
        self._changes = StoredTable(spark, f"{base_dir}/totals", schema, _merge_totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        texts = stream.select("text")
        hashtags = explode_hashtags(texts).selectExpr("'hashtag'", "hashtag", "1L")
        mentions = self._dictionary.mentions(texts).selectExpr(
            "'mention'", "entity", "mentions"
        )
        occurrences = hashtags.union(mentions).toDF("kind", "name", "uses")
        return occurrences.groupBy("kind", "name").agg(expr("sum(uses) AS total"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._changes.add(batch, batch_id)

    def totals(self) -> DataFrame:
        """Return the running ``total`` per ``kind`` and ``name``; unmentioned entities get 0."""
        zero_totals = self._dictionary.entries.selectExpr("'mention'", "entity", "0L")
        return _merge_totals(self._changes.read().union(zero_totals))


class HeavyHashtags(MicroBatchJob):
    """Tracks heavy-hitter hashtags in a summary of at most ``capacity`` hashtags."""

    def __init__(
        self, spark: SparkSession, base_dir: str, capacity: int = 2000
    ) -> None:
        super().__init__(spark, base_dir)
        self._capacity = capacity
        self._summaries = StoredTable(
            spark, f"{base_dir}/summary", "hashtag STRING, count BIGINT"
        )
        self._written: list[OwnFolder] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("text")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated_summary = sketches.update_heavy_hashtags(
            self.summary(), batch, self._capacity
        )
        self._written += self._summaries.add(updated_summary, batch_id).made
        while len(self._written) > _RETAINED_SUMMARIES:
            self._written.pop(0).remove()

    def summary(self) -> DataFrame:
        """Return the latest summary. Each batch writes a full snapshot."""
        return self._summaries.read_load(max(self._summaries.loads(), default=0))

    def above(self, min_share: float) -> DataFrame:
        """Return every hashtag that accounts for at least ``min_share`` of all occurrences.

        The result may include false positives just below the threshold.
        """
        return sketches.find_heavy_hashtags(self.summary(), self._capacity, min_share)
