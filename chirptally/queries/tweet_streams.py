"""Streaming jobs on decoded tweets. Each job processes all available input and then stops.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from chirptally.functions.times import HOUR
from chirptally.profiles import CANDIDATES, PARTIES
from chirptally.queries.inputs import load_entity_dictionary, resolve_job_folder
from chirptally.queries.sql_parts import (
    TWEETS_WITH_EVENT_TIME,
    entities_sql,
    hashtag_uses_sql,
    mentions_sql,
    window_start_sql,
)
from chirptally.sources.tables import stream_table
from chirptally.streaming.authors import AuthorProfiles, AuthorSessions
from chirptally.streaming.event_time import ClosedWindows, HashtagCounts, MentionCounts
from chirptally.streaming.hashtag_boards import HashtagMilestones, SlidingLeaderboard
from chirptally.streaming.reply_pairs import ReplyPairs
from chirptally.streaming.totals import HeavyHashtags, RunningTotals


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "tweets")


def stream_hashtag_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count hashtags per 15-second event-time window, without dropping late data."""
    job = HashtagCounts(
        spark, resolve_job_folder(spark, output_dir), CANDIDATES.window_seconds
    )
    return job.run(_tweets(spark, data_dir)).counts.read()


STREAM_HASHTAG_COUNTS_SQL = f"""
SELECT event_ms // 15000 * 15 AS window_start, hashtag, count(*) AS count
FROM {hashtag_uses_sql(TWEETS_WITH_EVENT_TIME)}
GROUP BY ALL
"""


def stream_mention_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count party mentions per 5-minute event-time window, without dropping late data."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    job = MentionCounts(
        spark, resolve_job_folder(spark, output_dir), dictionary, PARTIES.window_seconds
    )
    return job.run(_tweets(spark, data_dir)).counts.read()


STREAM_MENTION_COUNTS_SQL = f"""
SELECT event_ms // 300000 * 300 AS window_start, entity, sum(mentions)::BIGINT AS mentions
FROM {mentions_sql(TWEETS_WITH_EVENT_TIME, "parties")}
GROUP BY ALL
"""


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finalize party counts one minute after each window ends and count late mentions separately."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    folder = resolve_job_folder(spark, output_dir)
    job = ClosedWindows(
        spark, folder, dictionary, PARTIES.window_seconds, grace_seconds=60
    )
    return job.run(_tweets(spark, data_dir)).with_late_mentions()


STREAM_CLOSED_WINDOWS_SQL = f"""
SELECT window_start, entity, sum(if(late, 0, mentions))::BIGINT AS mentions,
       sum(if(late, mentions, 0))::BIGINT AS late_mentions
FROM (
    SELECT event_ms // 300000 * 300 AS window_start, entity, mentions,
           epoch_us(received_at) >= (window_start + 360) * 1000000 AS late
    FROM {mentions_sql(TWEETS_WITH_EVENT_TIME, "parties")}
)
GROUP BY ALL
"""


def stream_running_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per hashtag and candidate over the lifetime of the stream."""
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name)
    job = RunningTotals(spark, resolve_job_folder(spark, output_dir), dictionary)
    return job.run(_tweets(spark, data_dir)).totals()


STREAM_RUNNING_TOTALS_SQL = f"""
SELECT 'hashtag' AS kind, hashtag AS name, count(*) AS total
FROM {hashtag_uses_sql("tweets")} GROUP BY ALL
UNION ALL
SELECT 'mention', entity, coalesce(sum(mentions), 0)::BIGINT
FROM {entities_sql("candidates")} LEFT JOIN {mentions_sql("tweets", "candidates")} USING (entity)
GROUP BY ALL
"""


def approx_heavy_hashtags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the heavy-hitter hashtags (at least 0.5% of occurrences) using bounded state."""
    job = HeavyHashtags(spark, resolve_job_folder(spark, output_dir))
    return job.run(_tweets(spark, data_dir)).above(0.005)


def stream_sliding_top_hashtags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top five hashtags in a 25-minute window that slides every five minutes."""
    folder = resolve_job_folder(spark, output_dir)
    job = SlidingLeaderboard(
        spark, folder, PARTIES.window_seconds, PARTIES.cycles, PARTIES.top_hashtags
    )
    return job.run(_tweets(spark, data_dir)).leaderboard.read()


STREAM_SLIDING_TOP_HASHTAGS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank
FROM (
    SELECT {window_start_sql(300)} - 300 * step AS window_start, hashtag, count(*) AS count
    FROM {hashtag_uses_sql("tweets")}, range(5) steps(step) GROUP BY ALL
)
QUALIFY rank <= 5
"""


def stream_hashtag_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert when a hashtag's running total reaches each of 10, 100, 1,000 and so on."""
    job = HashtagMilestones(
        spark, resolve_job_folder(spark, output_dir), CANDIDATES.window_seconds
    )
    return job.run(_tweets(spark, data_dir)).alerts.read()


STREAM_HASHTAG_MILESTONES_SQL = f"""
SELECT hashtag, row_number() OVER life AS milestone, window_start, count(*) OVER life AS total
FROM (SELECT hashtag, {window_start_sql(15)} AS window_start FROM {hashtag_uses_sql("tweets")})
WINDOW life AS (PARTITION BY hashtag ORDER BY window_start)
QUALIFY regexp_full_match(milestone::VARCHAR, '10+')
"""


def author_profiles_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each author's latest profile and follower count from the user data in their tweets."""
    job = AuthorProfiles(spark, resolve_job_folder(spark, output_dir))
    return job.run(_tweets(spark, data_dir)).profiles.read()


AUTHOR_PROFILES_UPSERT_SQL = """
SELECT user_id, screen_name, followers, max(followers) OVER author AS peak_followers,
       min(seen) OVER author AS first_seen, seen AS last_seen
FROM (
    SELECT user_id, tweets.user.screen_name, tweets.user.followers_count AS followers,
           make_timestamp(epoch_us(received_at)) AS seen
    FROM tweets WHERE user_id IS NOT NULL AND tweets.user IS NOT NULL
)
WINDOW author AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY seen DESC, followers DESC NULLS LAST, screen_name NULLS LAST
) = 1
"""


def stream_author_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each author's tweets using a 30-minute inactivity gap."""
    job = AuthorSessions(spark, resolve_job_folder(spark, output_dir), gap_seconds=1800)
    return job.run(_tweets(spark, data_dir)).sessions()


STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH spaced AS (
    SELECT user_id, event_ms, text,
           event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS gap
    FROM {TWEETS_WITH_EVENT_TIME} WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS n_tweets,
       count(*) FILTER (starts_with(text, 'RT @')) AS retweets
FROM (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY event_ms) AS burst
    FROM spaced
)
GROUP BY user_id, burst
"""


def stream_reply_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join replies to parent tweets posted up to an hour earlier and compute the reply delay."""
    job = ReplyPairs(
        spark, resolve_job_folder(spark, output_dir), max_delay_seconds=HOUR
    )
    return job.run(_tweets(spark, data_dir)).pairs.read()


STREAM_REPLY_PAIRS_SQL = f"""
WITH timed AS {TWEETS_WITH_EVENT_TIME}
SELECT reply.id AS reply_id, parent.id AS parent_id,
       min(reply.event_ms - parent.event_ms) AS delay_ms
FROM timed reply JOIN timed parent ON reply.in_reply_to_status_id = parent.id
WHERE reply.id != parent.id AND reply.event_ms - parent.event_ms BETWEEN 0 AND 3600000
GROUP BY ALL
"""
