"""Streaming jobs that maintain author profiles and sessions from tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from chirptally.functions.text import is_retweet
from chirptally.functions.times import floor_to
from chirptally.operators.lateness import with_event_time
from chirptally.plans.bursts import assign_session_ids
from chirptally.sources.stored import StoredTable
from chirptally.streaming.job import MicroBatchJob

_PROFILES_SCHEMA = """
    user_id BIGINT, screen_name STRING, followers BIGINT, peak_followers BIGINT,
    first_seen TIMESTAMP, last_seen TIMESTAMP
"""

_SLOTS_SCHEMA = "user_id BIGINT, slot BIGINT, first BIGINT, last BIGINT, n_tweets BIGINT, retweets BIGINT"


class AuthorProfiles(MicroBatchJob):
    """Maintains author ``profiles``: latest name, latest and peak followers, first/last seen."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.profiles = StoredTable(
            spark, f"{folder}/profiles", _PROFILES_SCHEMA, _merge_profiles
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("user_id IS NOT NULL AND `user` IS NOT NULL").selectExpr(
            "user_id",
            "user.screen_name",
            "user.followers_count AS followers",
            "user.followers_count AS peak_followers",
            "received_at AS first_seen",
            "received_at AS last_seen",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.profiles.add(_merge_profiles(batch), batch_id)


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profiles per user, taking the name and follower count from the latest record.

    Ties are broken by followers descending, then name ascending, with nulls last.
    """
    latest_expr = """min(struct(
        -unix_micros(last_seen), followers IS NULL, ~followers, screen_name IS NULL,
        screen_name, followers
    ))"""
    return profiles.groupBy("user_id").agg(
        expr(f"{latest_expr}.screen_name AS screen_name"),
        expr(f"{latest_expr}.followers AS followers"),
        expr("max(peak_followers) AS peak_followers"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )


class AuthorSessions(MicroBatchJob):
    """Sessionizes tweets per author, splitting on inactivity longer than ``gap_seconds``.

    A late tweet can merge two sessions at any time, so each author's activity is stored in time
    slots of ``gap_seconds``. Sessions are built from the slots on read.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int) -> None:
        super().__init__(spark, folder)
        self._gap_ms = gap_seconds * 1000
        self._slots = StoredTable(spark, f"{folder}/slots", _SLOTS_SCHEMA, _merge_slots)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_event_time(stream.filter("user_id IS NOT NULL")).select(
            "user_id",
            floor_to("event_ms", self._gap_ms).alias("slot"),
            expr("event_ms AS first"),
            expr("event_ms AS last"),
            expr("1 AS n_tweets"),
            when(is_retweet("text"), 1).otherwise(0).alias("retweets"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._slots.add(_merge_slots(batch), batch_id)

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones, with times in epoch milliseconds."""
        sessionized = assign_session_ids(self._slots.read(), ["user_id"], self._gap_ms)
        sessions = _sum_activity(sessionized, "burst")
        return sessions.selectExpr(
            "user_id", "first AS start_ms", "last AS end_ms", "n_tweets", "retweets"
        )


def _merge_slots(slots: DataFrame) -> DataFrame:
    return _sum_activity(slots, "slot")


def _sum_activity(activity: DataFrame, group_column: str) -> DataFrame:
    return activity.groupBy("user_id", group_column).agg(
        expr("min(first) AS first"),
        expr("max(last) AS last"),
        expr("sum(n_tweets) AS n_tweets"),
        expr("sum(retweets) AS retweets"),
    )
