"""Jobs that ingest feed lines into Parquet with exactly-once semantics.

Valid and rejected lines share one write, partitioned by ``area``, so each line is parsed only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from chirptally.functions.times import utc_date
from chirptally.operators.tracking import Subscriptions
from chirptally.sources.feed import (
    get_accepted_lines,
    decode_lines,
    without_accepted_values,
)
from chirptally.sources.schemas import FEED_LINES_SCHEMA
from chirptally.sources.stored import StoredTable
from chirptally.sources.tables import stream_files
from chirptally.streaming.job import MicroBatchJob, StreamJob

_RELAY_SCHEMA = f"{FEED_LINES_SCHEMA}, keyword_flag BOOLEAN, reason STRING, area STRING, profile STRING"

_INGEST_SCHEMA = """
    id BIGINT, event_ms BIGINT, text STRING, followers BIGINT, reason STRING, value STRING,
    area STRING, event_date DATE
"""


class RelayJob(MicroBatchJob):
    """A producer that routes raw feed lines to each profile whose keywords they match.

    Any number of keywords is supported, and they may change between restarts.
    Without ``subscriptions``, every valid tweet line is forwarded with a null profile.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscriptions: Subscriptions | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._subscriptions = subscriptions
        self._lines = StoredTable(
            spark, f"{folder}/lines", _RELAY_SCHEMA, None, ["area", "profile"]
        )

    def landed(self) -> DataFrame:
        """Return the relayed lines with their ``profile``; ``keyword_flag`` marks exact matches."""
        return self._area("landing").drop("reason")

    def rejected(self) -> DataFrame:
        """Return the lines that are not valid tweets, each with its rejection ``reason``."""
        return self._area("quarantine").drop("keyword_flag", "profile")

    def follow(self, profile: str) -> DataFrame:
        """Stream a profile's feed lines from the landing area for a receiver to consume."""
        lines = stream_files(
            self.spark, self._lines.path, "parquet", f"{_RELAY_SCHEMA}, load STRING"
        )
        return lines.filter(col("profile") == profile).select(
            "line_id", "received_at", "value"
        )

    def _area(self, name: str) -> DataFrame:
        return self._lines.read().filter(col("area") == name).drop("area")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_lines(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._subscriptions is None:
            lines = batch.selectExpr(
                "*", "string(NULL) AS profile", "false AS keyword_flag"
            )
        else:
            lines = (
                self._subscriptions.hits(batch)
                .filter("reason IS NOT NULL OR size(keywords) > 0")
                .withColumn("keyword_flag", expr("size(exact) > 0"))
            )
        area_expr = "IF(reason IS NULL, 'landing', 'quarantine') AS area"
        self._lines.add(lines.selectExpr("*", area_expr), batch_id)


class IngestJob(StreamJob):
    """Decodes lines into a tweet table partitioned by UTC event date, quarantining invalid ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._path = f"{folder}/ingested"

    def tweets(self) -> DataFrame:
        """Return the decoded tweets. Filtering on ``event_date`` enables partition pruning."""
        return self._area("tweets").select(
            "id", "event_ms", "event_date", "text", "followers"
        )

    def rejected(self) -> DataFrame:
        """Return the lines that are not valid tweets, each with its rejection ``reason``."""
        return self._area("quarantine").select("reason", "value")

    def _area(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(_INGEST_SCHEMA)
            .parquet(self._path)
            .filter(col("area") == name)
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        decoded = without_accepted_values(
            decode_lines(stream, "id", "event_ms", "followers")
        )
        routed = decoded.select(
            *("id", "event_ms", "text", "followers", "reason", "value"),
            expr("IF(reason IS NULL, 'tweets', 'quarantine') AS area"),
            utc_date("event_ms").alias("event_date"),
        )
        return _parquet_sink(routed, self._path).partitionBy("area", "event_date")


class TweetDeduplicator(StreamJob):
    """Deduplicates tweets by ID. Duplicates can arrive at any time, so state never expires."""

    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._path = f"{folder}/tweets"

    def tweets(self) -> DataFrame:
        """Return one row per ID, with the ``line_id`` and ``text`` of an arbitrary occurrence."""
        return self.spark.read.schema("id BIGINT, line_id BIGINT, text STRING").parquet(
            self._path
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    np.unique(batch["id"].to_numpy(), return_index=True)[1]
                )

        accepted = get_accepted_lines(stream, "id").filter("id IS NOT NULL")
        tweets = accepted.select("id", "line_id", "text")
        # Streaming deduplication has no map-side step before its shuffle, so deduplicate each
        # Arrow batch first to reduce skew from a heavily repeated tweet. This step is stateless.
        locally_deduplicated = tweets.mapInArrow(deduplicate_batches, tweets.schema)
        return _parquet_sink(locally_deduplicated.dropDuplicates(["id"]), self._path)


def _parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path)
