"""A stored table holding the latest delivery of each tweet."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, desc_nulls_last, expr

from chirptally.jobs.quarantine import Quarantine
from chirptally.plans.ranking import top_per_group
from chirptally.plans.staging import cached
from chirptally.sources.feed import decode_lines, without_accepted_values
from chirptally.sources.stored import StoredTable

NO_ID = "no_id"

_SCHEMA = (
    "id BIGINT, received_at TIMESTAMP, origin STRING, text STRING, followers BIGINT"
)


def with_validated_id(lines: DataFrame, *fields: str) -> DataFrame:
    """Decode feed lines with their ``id``, treating a missing id as a rejection ``reason``."""
    reason = expr(f"coalesce(reason, IF(id IS NULL, '{NO_ID}', NULL))")
    return without_accepted_values(
        decode_lines(lines, "id", *fields).withColumn("reason", reason)
    )


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per id. Ties prefer the feed, more followers, then lowest text."""
    order = [
        desc("received_at"),
        desc(expr("origin = 'feed'")),
        desc_nulls_last("followers"),
        asc("text"),
    ]
    return top_per_group(deliveries, ["id"], order, limit=1).drop("rank")


class TweetArchive:
    """A tweet table deduplicated by id. Merges are idempotent and order-independent.

    Every merge is applied. Repeating one with the same input ``version`` uses no extra storage.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, f"{folder}/tweets", _SCHEMA, newest_deliveries)
        self.quarantine = Quarantine(spark, folder, lambda lines: lines.distinct())

    def merge_tweets(self, tweets: DataFrame, version: str | None = None) -> None:
        """Upsert decoded tweets, skipping those with null text."""
        deliveries = tweets.filter("text IS NOT NULL").selectExpr(
            "id",
            "received_at",
            "'archive' AS origin",
            "text",
            "user.followers_count AS followers",
        )
        self.table.add(
            newest_deliveries(deliveries), _build_load_name("archive", version)
        )

    def merge_feed(self, lines: DataFrame, version: str | None = None) -> None:
        """Upsert raw feed lines, quarantining those with a missing text or id."""
        load_name = _build_load_name("feed", version)
        with cached(with_validated_id(lines, "followers")) as decoded:
            deliveries = decoded.filter("reason IS NULL").selectExpr(
                "id", "received_at", "'feed' AS origin", "text", "followers"
            )
            self.quarantine.add(decoded.filter("reason IS NOT NULL"), load_name)
            self.table.add(newest_deliveries(deliveries), load_name)


def _build_load_name(origin: str, version: str | None) -> str:
    return f"{origin}-{version or uuid.uuid4().hex}"
