"""A tweet archive and its totals, with the feed's delete notices applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.mentions import extract_hashtags_and_mentions
from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import StagedResult, stage
from chirptally.sources.feed import decode_lines
from chirptally.sources.schemas import TWEETS_SCHEMA
from chirptally.sources.stored import (
    StoredTable,
    TimePartitionedTable,
    sum_by,
    in_any_range,
)
from chirptally.streaming.job import MicroBatchJob

# Ids increase with creation time, so each id range covers a few hours of tweets.
_IDS_PER_PARTITION = 1 << 46


def union_tweets_and_delete_notices(tweets: DataFrame, lines: DataFrame) -> DataFrame:
    """Union tweets and delete notices into one stream with an ``is_notice`` flag.

    A notice carries only the ``id`` of the deleted tweet.
    """
    notices = decode_lines(lines, "deleted_id").filter("deleted_id IS NOT NULL")
    return tweets.withColumn("is_notice", lit(False)).unionByName(
        notices.selectExpr("deleted_id AS id", "true AS is_notice"),
        allowMissingColumns=True,
    )


class DeletionTracker(MicroBatchJob):
    """Consumes :func:`union_tweets_and_delete_notices`, applying deletes in any arrival order.

    ``totals`` holds the ``remaining`` and ``withdrawn`` counts of every hashtag and entity. A tweet
    with a known delete notice is never stored. One stored before its notice is soft-deleted:
    files are not rewritten, so the archive must be read through :meth:`tweets`.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, dictionary: EntityDictionary
    ) -> None:
        super().__init__(spark, base_dir)
        self._dictionary = dictionary
        partition_options = {
            "clock": "id",
            "sort_by": "id",
            "period": _IDS_PER_PARTITION,
        }
        self._copy = TimePartitionedTable(
            spark,
            f"{base_dir}/tweets",
            f"{TWEETS_SCHEMA}, batch BIGINT",
            **partition_options,
        )
        self.notices = TimePartitionedTable(
            spark, f"{base_dir}/notices", "id BIGINT, batch BIGINT", **partition_options
        )
        schema = "kind STRING, name STRING, remaining BIGINT, withdrawn BIGINT"
        self.totals = StoredTable(
            spark, f"{base_dir}/totals", schema, sum_by("kind", "name")
        )

    def tweets(self) -> DataFrame:
        """Return the archived tweets that have not been deleted."""
        deleted_ids = stage(self.notices.read().select("id"))
        return _join_delete_notices(self._copy.read(), deleted_ids, "anti").drop(
            "batch"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        staged_batch = stage(batch.withColumn("batch", lit(batch_id))).frame
        tweets = staged_batch.filter("NOT is_notice")
        previous_notices = self._earlier(self.notices, staged_batch, batch_id)
        combined_notices = previous_notices.union(
            staged_batch.filter("is_notice").select("id", "batch")
        )
        notices = stage(
            combined_notices.groupBy("id").agg(F.min("batch").alias("batch"))
        )
        new_notices = stage(notices.frame.filter(f"batch = {batch_id}"))
        active_tweets = _join_delete_notices(tweets, notices, "anti")
        self.notices.add(new_notices.frame, batch_id)
        self._copy.add(active_tweets, batch_id)

        soft_deleted_tweets = _join_delete_notices(
            self._earlier(self._copy, new_notices.frame, batch_id), new_notices, "semi"
        )
        deltas = (
            active_tweets.selectExpr("text", "1 AS stays", "0 AS goes")
            .union(
                _join_delete_notices(tweets, notices, "semi").selectExpr(
                    "text", "0", "1"
                )
            )
            .union(soft_deleted_tweets.selectExpr("text", "-1", "1"))
        )
        grouped_deltas = extract_hashtags_and_mentions(
            deltas, self._dictionary
        ).groupBy("kind", "name")
        sum_exprs = (
            expr("sum(uses * stays) AS remaining"),
            expr("sum(uses * goes) AS withdrawn"),
        )
        self.totals.add(grouped_deltas.agg(*sum_exprs), batch_id)

    def _earlier(
        self, table: TimePartitionedTable, df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Read the rows written by earlier batches in the id ranges covered by ``df``."""
        id_ranges = table.spans_of(df, "id")
        return (
            table.read_spans(id_ranges)
            .filter(in_any_range(id_ranges, "id"))
            .filter(f"batch < {batch_id}")
        )


def _join_delete_notices(
    tweets: DataFrame, notices: StagedResult, how: str
) -> DataFrame:
    return join_lookup(tweets, notices.frame.select("id"), ["id"], notices.size, how)
