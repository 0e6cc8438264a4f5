"""Queries on the raw feed and its arrival times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chirptally.jobs.quarantine import Quarantine
from chirptally.operators import census, feed_quality, lateness, posts
from chirptally.profiles import CANDIDATES, PARTIES
from chirptally.queries.inputs import resolve_job_folder, read_feed_lines, read_tweets
from chirptally.queries.sql_parts import (
    ACCEPTED_LINES,
    PARSED_LINES,
    TWEETS_WITH_EVENT_TIME,
    window_start_sql,
)
from chirptally.sources.feed import get_accepted_lines, get_rejected_lines
from chirptally.sources.tables import table_version


def decode_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tweet in the feed into typed columns; missing or mistyped fields are null."""
    id_and_time_cols = ["id", "created_at", "timestamp_ms", "event_ms"]
    parsed_df = get_accepted_lines(
        read_feed_lines(spark, data_dir), *id_and_time_cols, "followers", "hashtags"
    )
    hashtag_count = expr("bigint(array_size(hashtags)) AS hashtag_count")
    return parsed_df.select(
        "line_id", *id_and_time_cols, "text", "followers", hashtag_count
    )


DECODE_TWEETS_SQL = f"""
SELECT line_id, id, created_at, timestamp_ms, event_ms, text, followers,
       len(hashtags) AS hashtag_count
FROM {ACCEPTED_LINES}
"""


def reject_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine feed lines that cannot be parsed or have no text, with the rejection reason."""
    quarantine = Quarantine(spark, resolve_job_folder(spark, output_dir))
    lines_df = read_feed_lines(spark, data_dir)
    load = quarantine.add(get_rejected_lines(lines_df), table_version(lines_df))
    return quarantine.read_load(load).select("line_id", "reason", "value")


REJECT_BAD_RECORDS_SQL = f"""
SELECT line_id, reason, value FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten tweets of each 15-second feed window, and whether more followed."""
    parsed_df = get_accepted_lines(
        read_feed_lines(spark, data_dir), "hashtags", "followers"
    )
    preview_df = posts.preview_lines(parsed_df, CANDIDATES.window_seconds, size=10)
    hashtags = posts.join_with_spaces("hashtags").alias("hashtags")
    return preview_df.select(
        "window_start", "position", "line_id", "text", hashtags, "followers", "has_more"
    )


BATCH_PREVIEW_SQL = f"""
SELECT {window_start_sql(15)} AS window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY received_at, line_id) AS position,
       line_id, text,
       if(len(hashtags) > 0, coalesce(array_to_string(hashtags, ' '), ''), NULL) AS hashtags,
       followers, count(*) OVER (PARTITION BY window_start) > 10 AS has_more
FROM {ACCEPTED_LINES}
QUALIFY position <= 10
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines, rate-limit notices and duplicates per 5-minute window."""
    return feed_quality.feed_health(
        read_feed_lines(spark, data_dir), PARTIES.window_seconds
    )


FEED_HEALTH_SQL = f"""
SELECT {window_start_sql(300)} AS window_start, count(*) AS lines,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'no_text') AS no_text,
       count(*) FILTER (reason = 'malformed') AS malformed,
       count(document ->> '$.limit') FILTER (reason = 'no_text') AS limit_notices,
       count(*) FILTER (reason IS NULL AND delivery > 1) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY received_at, line_id) AS delivery
    FROM {PARSED_LINES}
)
GROUP BY ALL
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages over 15 seconds, with the next minute's line count to show any backlog."""
    return feed_quality.feed_gaps(
        read_feed_lines(spark, data_dir), min_seconds=15, backlog_seconds=60
    )


FEED_GAPS_SQL = """
WITH arrivals AS (SELECT epoch_us(received_at) AS arrival FROM feed_lines)
SELECT make_timestamp(earlier) AS gap_start, make_timestamp(later) AS gap_end,
       (later - earlier) // 1000 AS gap_ms,
       (SELECT count(*) FROM arrivals WHERE arrival >= later AND arrival < later + 60000000)
           AS lines_after
FROM (SELECT lag(arrival) OVER (ORDER BY arrival) AS earlier, arrival AS later FROM arrivals)
WHERE later - earlier > 15000000
"""


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival lag and count tweets arriving outside their 15-second event window."""
    return lateness.arrival_lag(read_tweets(spark, data_dir), CANDIDATES.window_seconds)


ARRIVAL_LAG_SQL = f"""
SELECT hour_start, len(lags) AS n_tweets, lags[(len(lags) + 1) // 2] AS median_ms,
       lags[(99 * len(lags) + 99) // 100] AS p99_ms, lags[-1] AS max_ms, moved
FROM (
    SELECT {window_start_sql(3600)} AS hour_start,
           list_sort(list(epoch_us(received_at) // 1000 - event_ms)) AS lags,
           count(*) FILTER ({window_start_sql(15)} != event_ms // 15000 * 15) AS moved
    FROM {TWEETS_WITH_EVENT_TIME} GROUP BY ALL
)
"""


def lateness_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets a watermark would drop for each window size and allowed lateness."""
    window_sizes = [CANDIDATES.window_seconds, PARTIES.window_seconds]
    return lateness.compute_watermark_drops(
        read_tweets(spark, data_dir), window_sizes, [0, 7, 60, 300, 3600]
    )


LATENESS_LOSS_AUDIT_SQL = f"""
WITH arrivals AS (
    SELECT event_ms, max(event_ms) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS horizon
    FROM {TWEETS_WITH_EVENT_TIME}
)
SELECT width::BIGINT AS window_seconds, delay::BIGINT AS delay_seconds,
       (SELECT count(*) FROM arrivals) AS n_tweets,
       (SELECT count(*) FROM arrivals
        WHERE ((event_ms // (width * 1000) + 1) * width + delay) * 1000 <= horizon) AS lost
FROM unnest([15, 300]) widths(width), unnest([0, 7, 60, 300, 3600]) delays(delay)
"""


def feed_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the raw feed: its types, frequency and first-seen time."""
    return census.profile_json_fields(read_feed_lines(spark, data_dir))


FEED_SCHEMA_CENSUS_SQL = rf"""
WITH objects AS (
    SELECT line_id, document, if(reason IS NULL, 'tweet', 'other') AS kind,
           make_timestamp(epoch_us(received_at)) AS seen, count(*) OVER (PARTITION BY kind) AS total
    FROM {PARSED_LINES} WHERE document IS NOT NULL
)
SELECT kind, regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g') AS path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT line_id) AS lines,
       count(DISTINCT line_id) / max(total) AS share,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM objects, json_tree(document) node
WHERE node.fullkey != '$'
GROUP BY ALL
"""
