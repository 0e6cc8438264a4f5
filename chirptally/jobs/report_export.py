"""Rebuild the two report tables from the archive and export them for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.functions.times import arrival_window
from chirptally.operators import reports
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import count_hashtags
from chirptally.operators.mentions import count_mentions
from chirptally.profiles import Profile
from chirptally.sources.exports import TableExport


class ReportExport:
    """Exports ``mentions`` (cumulative counts per cycle) and ``hashtags`` (totals per hashtag)."""

    def __init__(self, spark: SparkSession, folder: str, profile: Profile) -> None:
        self._profile = profile
        self.mentions = TableExport(
            spark, f"{folder}/mentions", reports.mention_report_schema(profile)
        )
        self.hashtags = TableExport(
            spark, f"{folder}/hashtags", reports.HASHTAG_REPORT_SCHEMA
        )

    def write(self, tweets: DataFrame, dictionary: EntityDictionary) -> None:
        """Build both tables from ``tweets`` and overwrite any previous export."""
        profile = self._profile
        window = arrival_window(self._profile.window_seconds)
        counts = count_mentions(tweets, dictionary, window)
        active_windows = tweets.select(window)
        self.mentions.write(
            reports.mention_report(counts, active_windows, dictionary, profile)
        )
        self.hashtags.write(
            reports.hashtag_report(count_hashtags(tweets, window), profile)
        )
