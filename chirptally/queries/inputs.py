"""Shared input loaders for queries."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.operators.dictionary import EntityDictionary, load_dictionary
from chirptally.operators.tracking import Subscriptions
from chirptally.sources.folders import create_scratch_folder
from chirptally.sources.tables import read_table


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tweet archive, which has one row per tweet delivery."""
    return read_table(spark, data_dir, "tweets")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, which has one row per line received."""
    return read_table(spark, data_dir, "feed_lines")


def load_entity_dictionary(
    spark: SparkSession, data_dir: str, *profiles: str
) -> EntityDictionary:
    """Load the entity dictionary for the given profiles."""
    return load_dictionary(read_table(spark, data_dir, "tracked_entities"), *profiles)


def load_subscriptions(
    spark: SparkSession, data_dir: str, *profiles: str
) -> Subscriptions:
    """Load tracked keywords for the given profiles, or for all profiles if none are given."""
    return Subscriptions(read_table(spark, data_dir, "track_keywords"), *profiles)


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise create a temporary folder for the job's tables."""
    return output_dir or create_scratch_folder(spark, "job").path
