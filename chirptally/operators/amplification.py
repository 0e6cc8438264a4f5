"""Repeated texts that inflate the counts: retweets, and messages pasted by many accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    rlike,
    timestamp_micros,
)

from chirptally.functions.text import RETWEET_PREFIX, is_retweet
from chirptally.functions.times import HOUR, arrival_window, floor_to
from chirptally.plans.bursts import assign_session_ids
from chirptally.plans.columns import with_column_once
from chirptally.plans.joins import join_lookup
from chirptally.plans.ranking import top_per_group
from chirptally.plans.staging import stage

RETWEET_PATTERN = f"^{RETWEET_PREFIX}([A-Za-z0-9_]+):"

# Strip @mentions and URLs, which vary between pasted copies of the same message.
MESSAGE_EXPR = """array_join(
    filter(
        split(text, ' '),
        token -> token != '' AND NOT startswith(token, '@') AND NOT startswith(token, 'http')
    ),
    ' '
)"""


def get_top_retweets(tweets: DataFrame, limit: int) -> DataFrame:
    """Return each hour's top texts by distinct retweets, with their distinct retweeter counts."""
    retweets = tweets.filter(is_retweet("text")).filter(
        rlike("text", lit(RETWEET_PATTERN))
    )
    counts = retweets.groupBy(arrival_window(HOUR, "hour_start"), "text").agg(
        expr("count(DISTINCT id) AS retweets"),
        expr("count(DISTINCT user_id) AS retweeters"),
    )
    top = top_per_group(counts, ["hour_start"], [desc("retweets"), "text"], limit)
    author = regexp_extract("text", RETWEET_PATTERN, 1).alias("original_author")
    return top.select("hour_start", "rank", "text", author, "retweets", "retweeters")


def detect_copy_paste_bursts(
    tweets: DataFrame, gap_seconds: int, min_authors: int
) -> DataFrame:
    """Find bursts in which at least ``min_authors`` accounts post the same non-retweet message.

    A burst ends when the message has not been seen for more than ``gap_seconds``.
    """
    gap_micros = gap_seconds * 1_000_000
    non_retweets = tweets.filter(isnotnull("user_id") & ~is_retweet("text"))
    posts = (
        with_column_once(non_retweets, "message", expr(MESSAGE_EXPR))
        .filter("message != ''")
        .selectExpr("message", "id", "user_id", "unix_micros(received_at) AS time")
        .withColumn("slot", floor_to("time", gap_micros))
    )
    slot_stats = posts.groupBy("message", "slot").agg(
        expr("min(time) AS first"), expr("max(time) AS last"), expr("count(1) AS posts")
    )
    burst_window = Window.partitionBy("message").orderBy("burst").rangeBetween(0, 0)
    # Most messages are posted only once, so filter them out before the distinct counts.
    candidate_slots = stage(
        assign_session_ids(slot_stats, ["message"], gap_micros)
        .withColumns(
            {
                "first_seen": timestamp_micros(F.min("first").over(burst_window)),
                "last_seen": timestamp_micros(F.max("last").over(burst_window)),
                "size": F.sum("posts").over(burst_window),
            }
        )
        .filter(f"size >= {min_authors}")
        .select("message", "slot", "first_seen", "last_seen")
    )
    return (
        join_lookup(
            posts, candidate_slots.frame, ["message", "slot"], candidate_slots.size
        )
        .groupBy("message", "first_seen", "last_seen")
        .agg(
            expr("count(DISTINCT user_id) AS authors"),
            expr("count(DISTINCT id) AS n_tweets"),
        )
        .filter(f"authors >= {min_authors}")
    )
