"""Stored hashtag totals aggregated across multiple sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chirptally.operators.hashtags import count_hashtags
from chirptally.sources.stored import StoredTable, sum_by
from chirptally.streaming.job import MicroBatchJob


class HashtagTotals:
    """A table with one row per hashtag: a ``<source>_count`` per source and a total ``count``."""

    def __init__(
        self, spark: SparkSession, folder: str, sources: Sequence[str]
    ) -> None:
        if not all(source.isidentifier() for source in sources):
            raise ValueError("sources must be named like identifiers")
        self._folder = folder
        self._sources = list(sources)
        source_fields = "".join(f"`{source}_count` BIGINT, " for source in sources)
        schema = f"hashtag STRING, {source_fields}count BIGINT"
        self.table = StoredTable(
            spark, f"{folder}/hashtag_totals", schema, sum_by("hashtag")
        )

    def merge(self, texts: DataFrame, source: str) -> None:
        """Merge hashtag counts from the unprocessed files in the ``texts`` stream.

        Each source checkpoints its processed files by name, so sources can be merged repeatedly
        and in any order. Input files must be immutable.
        """
        if source not in self._sources:
            raise ValueError(
                f"unknown source {source!r}; this table has {self._sources}"
            )
        _SourceMerge(self.table, f"{self._folder}/sources/{source}", source).run(texts)


class _SourceMerge(MicroBatchJob):
    def __init__(self, table: StoredTable, folder: str, source: str) -> None:
        super().__init__(table.spark, folder)
        self._table = table
        self._source = source

    def has_output(self) -> bool:
        return any(load.startswith(f"{self._source}-") for load in self._table.loads())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("text")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        source_counts = dict.fromkeys(self._table.schema.names[1:-1], lit(0))
        source_counts[f"{self._source}_count"] = col("count")
        self._table.add(
            count_hashtags(batch).withColumns(source_counts),
            f"{self._source}-{batch_id}",
        )
