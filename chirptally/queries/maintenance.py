"""Batch jobs that write or update stored tables and return results read back from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chirptally.functions.times import HOUR
from chirptally.jobs.archive import TweetArchive
from chirptally.jobs.backfill import BackfilledCounts
from chirptally.jobs.hashtag_totals import HashtagTotals
from chirptally.jobs.reconciliation import Reconciliation
from chirptally.jobs.report_export import ReportExport
from chirptally.operators.reports import compute_report_totals
from chirptally.operators.series import Timeline
from chirptally.profiles import PARTIES
from chirptally.queries.inputs import (
    load_entity_dictionary,
    resolve_job_folder,
    read_feed_lines,
    read_tweets,
)
from chirptally.queries.sql_parts import (
    ACCEPTED_LINES,
    EVENT_MS,
    TWEETS_WITH_EVENT_TIME,
    entities_sql,
    hashtag_uses_sql,
    mentions_sql,
    window_start_sql,
)
from chirptally.sources.exports import FORMATS
from chirptally.sources.feed import get_accepted_lines
from chirptally.sources.tables import stream_table, table_version


def report_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive's report tables as Parquet, CSV and JSON, and return totals per format."""
    export = ReportExport(spark, resolve_job_folder(spark, output_dir), PARTIES)
    export.write(
        read_tweets(spark, data_dir),
        load_entity_dictionary(spark, data_dir, PARTIES.name),
    )
    format_totals = [
        compute_report_totals(
            export.mentions.read(fmt), export.hashtags.read(fmt), PARTIES
        ).select(lit(fmt).alias("format"), "*")
        for fmt in FORMATS
    ]
    return reduce(lambda acc, df: acc.unionByName(df), format_totals)


REPORT_SINK_SQL = f"""
SELECT format, kind, {window_start_sql(1500)} AS report_start, name, sum(uses)::BIGINT AS total
FROM (
    SELECT 'hashtag' AS kind, received_at, hashtag AS name, 1 AS uses FROM {hashtag_uses_sql("tweets")}
    UNION ALL
    SELECT 'mention', received_at, entity, mentions FROM {mentions_sql("tweets", "parties")}
    UNION ALL
    SELECT 'mention', received_at, entity, 0 FROM tweets, {entities_sql("parties")}
), unnest(['parquet', 'csv', 'json']) formats(format)
GROUP BY ALL
"""


def merge_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the archive's hashtag totals, then merge the feed's counts into them."""
    totals = HashtagTotals(
        spark, resolve_job_folder(spark, output_dir), ["archive", "feed"]
    )
    totals.merge(stream_table(spark, data_dir, "tweets"), "archive")
    totals.merge(
        get_accepted_lines(stream_table(spark, data_dir, "feed_lines")), "feed"
    )
    return totals.table.read()


MERGE_COUNTS_SQL = f"""
SELECT hashtag, count(*) FILTER (archived) AS archive_count,
       count(*) FILTER (NOT archived) AS feed_count, count(*) AS count
FROM (
    SELECT hashtag, true AS archived FROM {hashtag_uses_sql("tweets")}
    UNION ALL
    SELECT hashtag, false FROM {hashtag_uses_sql(ACCEPTED_LINES)}
)
GROUP BY hashtag
"""


def archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert archive and feed tweets into one table, keeping the latest delivery per tweet ID."""
    archive = TweetArchive(spark, resolve_job_folder(spark, output_dir))
    tweets = read_tweets(spark, data_dir)
    feed_lines = read_feed_lines(spark, data_dir)
    archive.merge_tweets(tweets, table_version(tweets))
    archive.merge_feed(feed_lines, table_version(feed_lines))
    return archive.table.read()


ARCHIVE_UPSERT_SQL = f"""
SELECT *
FROM (
    SELECT id, make_timestamp(epoch_us(received_at)) AS received_at, 'archive' AS origin, text,
           tweets.user.followers_count AS followers
    FROM tweets WHERE text IS NOT NULL
    UNION ALL
    SELECT id, make_timestamp(epoch_us(received_at)), 'feed', text, followers
    FROM {ACCEPTED_LINES} WHERE id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC, origin DESC, followers DESC NULLS LAST, text
) = 1
"""


def late_count_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count party mentions per 5-minute event-time window, backfilling from each hourly load."""
    tweets = read_tweets(spark, data_dir)
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    job_folder = resolve_job_folder(spark, output_dir)
    backfill = BackfilledCounts(spark, job_folder, dictionary, PARTIES.window_seconds)
    # Load all complete hours in one pass. The latest hour may be incomplete, so load it separately.
    timeline = Timeline.spanning(tweets, HOUR)
    latest_hour_expr = (
        f"timestamp_seconds({timeline.window_start(timeline.length - 1)})"
    )
    backfill.apply(tweets.filter(f"received_at < {latest_hour_expr}"))
    backfill.apply(tweets.filter(f"received_at >= {latest_hour_expr}"))
    return backfill.counts()


LATE_COUNT_BACKFILL_SQL = f"""
SELECT window_start, entity, sum(added)::BIGINT AS mentions,
       first(added ORDER BY load_hour)::BIGINT AS first_mentions, count(*) AS loads
FROM (
    SELECT event_ms // 300000 * 300 AS window_start, entity, {window_start_sql(3600)} AS load_hour,
           sum(mentions) AS added
    FROM {mentions_sql(TWEETS_WITH_EVENT_TIME, "parties")} GROUP BY ALL
)
GROUP BY ALL
"""


def capture_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tweets missing or mismatched across archive and feed per 5-minute event-time window."""
    tweets = read_tweets(spark, data_dir)
    feed_lines = read_feed_lines(spark, data_dir)
    version = f"{table_version(tweets)}-{table_version(feed_lines)}"
    job = Reconciliation(spark, resolve_job_folder(spark, output_dir))
    return job.compare(tweets, feed_lines, PARTIES.window_seconds, version)


CAPTURE_RECONCILIATION_SQL = f"""
SELECT written // 300000 * 300 AS window_start,
       count(*) FILTER (fed IS NULL) AS archive_only, count(*) FILTER (kept IS NULL) AS feed_only,
       count(*) - archive_only - feed_only AS shared,
       count(*) FILTER (NOT list_has_any(kept, fed)) AS conflicts,
       count(*) + archive_only * feed_only / (shared + 1) AS estimated_total
FROM (
    SELECT min(event_ms) AS written, list(text) FILTER (archived) AS kept,
           list(text) FILTER (NOT archived) AS fed
    FROM (
        SELECT id, {EVENT_MS} AS event_ms, text, true AS archived FROM tweets
        UNION ALL
        SELECT id, event_ms, text, false FROM {ACCEPTED_LINES}
    )
    WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY id
)
WHERE written IS NOT NULL
GROUP BY window_start
"""
