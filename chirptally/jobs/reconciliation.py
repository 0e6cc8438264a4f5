"""Reconcile two captures of the same feed by tweet id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chirptally.functions.times import event_ms, event_window
from chirptally.jobs.archive import with_validated_id
from chirptally.jobs.quarantine import Quarantine
from chirptally.plans.staging import cached, stage
from chirptally.sources.stored import StoredTable

_FINDING_EXPR = """CASE
    WHEN NOT bool_or(fed) THEN 'archive_only' WHEN NOT bool_or(archived) THEN 'feed_only'
    WHEN NOT bool_or(archived AND fed) THEN 'conflict'
END AS finding"""


class Reconciliation:
    """Stores ``findings``: ids missing from one capture, or with no text common to both."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "id BIGINT, event_ms BIGINT, finding STRING"
        self.findings = StoredTable(spark, f"{folder}/findings", schema)
        self.quarantine = Quarantine(spark, folder)

    def compare(
        self, tweets: DataFrame, lines: DataFrame, window_seconds: int, version: str
    ) -> DataFrame:
        """Store the findings as load ``version`` and return their counts per event-time window.

        ``estimated_total`` includes tweets likely missed by both captures, using Chapman's
        capture-recapture estimator. It assumes that the captures miss tweets independently.
        """
        with cached(with_validated_id(lines, "event_ms")) as decoded:
            self.quarantine.add(decoded.filter("reason IS NOT NULL"), version)
            feed_rows = decoded.filter("reason IS NULL").select(
                "id", "event_ms", "text", lit(True)
            )
            archive_rows = tweets.filter("text IS NOT NULL").select(
                "id", event_ms(), "text", lit(False)
            )
            reconciled = stage(
                _reconcile_deliveries(
                    feed_rows.union(archive_rows).toDF("id", "event_ms", "text", "fed")
                )
            ).frame
        self.findings.add(reconciled.filter("finding IS NOT NULL"), version)
        counts = (
            reconciled.filter("event_ms IS NOT NULL")
            .groupBy(event_window(window_seconds))
            .agg(
                expr("count_if(finding = 'archive_only') AS archive_only"),
                expr("count_if(finding = 'feed_only') AS feed_only"),
                expr("count_if(finding IS NULL OR finding = 'conflict') AS shared"),
                expr("count_if(finding = 'conflict') AS conflicts"),
            )
        )
        estimated_missed = "double(archive_only) * feed_only / (shared + 1)"
        estimated_total = expr(
            f"archive_only + feed_only + shared + {estimated_missed}"
        )
        return counts.withColumn("estimated_total", estimated_total)


def _reconcile_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each id's earliest event time and finding, if any. Compare texts by SHA-256 digest."""
    by_text = deliveries.groupBy("id", expr("unhex(sha2(text, 256))")).agg(
        expr("min(event_ms) AS event_ms"),
        expr("bool_or(fed) AS fed"),
        expr("bool_or(NOT fed) AS archived"),
    )
    return by_text.groupBy("id").agg(
        expr("min(event_ms) AS event_ms"), expr(_FINDING_EXPR)
    )
