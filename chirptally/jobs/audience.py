"""Stored sketches of the distinct authors who mention each entity."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.operators import sketches
from chirptally.operators.dictionary import EntityDictionary
from chirptally.sources.stored import StoredTable


class AudienceSketches:
    """A table with one compact sketch per hour and entity, used to estimate audience sizes."""

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: EntityDictionary
    ) -> None:
        self._dictionary = dictionary
        self.table = StoredTable(
            spark,
            f"{folder}/sketches",
            sketches.AUDIENCE_SCHEMA,
            sketches.merge_audience_sketches,
        )

    def add(self, tweets: DataFrame) -> None:
        """Merge tweets into the sketches. Adding the same tweets again is idempotent."""
        self.table.add(
            sketches.build_audience_sketches(tweets, self._dictionary),
            self.table.next_load(),
        )

    def growth(self) -> DataFrame:
        """Estimate the hourly and cumulative number of distinct authors for each entity."""
        return sketches.estimate_audience_growth(self.table.read())

    def overlap(self) -> DataFrame:
        """Estimate the audience union and intersection sizes for each pair of entities."""
        return sketches.estimate_audience_overlap(self.table.read(), self._dictionary)
