"""The quarantine table for feed lines that jobs reject."""

from pyspark.sql import SparkSession

from chirptally.sources.stored import MergeFunction, StoredTable


class Quarantine(StoredTable):
    """A table of raw lines and their rejection ``reason``, stored in ``folder/quarantine``."""

    def __init__(
        self, spark: SparkSession, folder: str, merge: MergeFunction | None = None
    ) -> None:
        schema = "line_id BIGINT, received_at TIMESTAMP, reason STRING, value STRING"
        super().__init__(spark, f"{folder}/quarantine", schema, merge)
