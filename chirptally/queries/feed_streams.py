"""Streaming jobs over the raw feed. Each processes all available data and then stops.

Rerunning a job with the same ``output_dir`` resumes it and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from chirptally.operators.reports import cumulative_column_names
from chirptally.profiles import CANDIDATES, PARTIES, Profile
from chirptally.queries.inputs import (
    load_entity_dictionary,
    resolve_job_folder,
    load_subscriptions,
)
from chirptally.queries.sql_parts import (
    ACCEPTED_LINES,
    FLAG_TOKENS,
    PARSED_LINES,
    WORDS,
    hashtag_uses_sql,
    json_integer_sql,
    mentions_sql,
    entity_matches_sql,
    tracked_rows_sql,
    window_start_sql,
)
from chirptally.sources.tables import stream_table
from chirptally.streaming.landing import RelayJob, TweetDeduplicator
from chirptally.streaming.receiver import Receiver
from chirptally.streaming.withdrawals import (
    DeletionTracker,
    union_tweets_and_delete_notices,
)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_lines")


def raw_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every feed line containing a tweet to the landing table, unmodified, for replay."""
    relay = RelayJob(spark, resolve_job_folder(spark, output_dir)).run(
        _read_feed_stream(spark, data_dir)
    )
    return relay.landed().select("line_id", "value")


RAW_LANDING_SQL = f"SELECT line_id, value FROM {ACCEPTED_LINES}"


def relay_tracked_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the producer: ingest lines matching each profile's keywords and flag exact matches."""
    relay = RelayJob(
        spark,
        resolve_job_folder(spark, output_dir),
        load_subscriptions(spark, data_dir),
    )
    relay.run(_read_feed_stream(spark, data_dir))
    return relay.landed().select("line_id", "profile", "value", "keyword_flag")


RELAY_TRACKED_FEED_SQL = f"""
SELECT line_id, profile, value, list_has_any({FLAG_TOKENS}, spellings) AS keyword_flag
FROM {ACCEPTED_LINES},
     (SELECT profile, list(keyword) AS spellings, list(lower(keyword)) AS lowered
      FROM track_keywords GROUP BY profile)
WHERE list_has_any({WORDS}, lowered)
"""


def _mention_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, profile: Profile
) -> DataFrame:
    receiver = Receiver(
        spark,
        resolve_job_folder(spark, output_dir),
        profile,
        dictionary=load_entity_dictionary(spark, data_dir, profile.name),
        subscriptions=load_subscriptions(spark, data_dir, profile.name),
        hashtags=False,
    )
    return receiver.run(_read_feed_stream(spark, data_dir)).mention_report.read()


def _mention_report_sql(profile: str, seconds: int) -> str:
    cycle_expr = f"({window_start_sql(seconds)} - report_start) // {seconds} + 1"
    cumulative_exprs = [
        f"sum(if({cycle_expr} <= {k}, mentions, 0))::BIGINT AS cum_{k}"
        for k in range(1, 6)
    ]
    return f"""
    SELECT report_start, entity, {", ".join(cumulative_exprs)}
    FROM (SELECT *, {window_start_sql(5 * seconds)} AS report_start
          FROM {entity_matches_sql(tracked_rows_sql(ACCEPTED_LINES, profile), profile)})
    GROUP BY ALL
    """


def _hashtag_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, profile: Profile
) -> DataFrame:
    subscriptions = load_subscriptions(spark, data_dir, profile.name)
    receiver = Receiver(
        spark,
        resolve_job_folder(spark, output_dir),
        profile,
        subscriptions=subscriptions,
    )
    report = receiver.run(_read_feed_stream(spark, data_dir)).hashtag_report.read()
    return report.select("report_start", "hashtag", "count", "windows")


def _hashtag_report_sql(profile: str, seconds: int, kept: str) -> str:
    return f"""
    SELECT report_start, hashtag, sum(uses)::BIGINT AS count, count(*) AS windows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY uses DESC, hashtag) AS rank
        FROM (
            SELECT {window_start_sql(5 * seconds)} AS report_start, {window_start_sql(seconds)} AS window_start,
                   hashtag, count(*) AS uses
            FROM {hashtag_uses_sql(tracked_rows_sql(ACCEPTED_LINES, profile))} GROUP BY ALL
        )
    )
    WHERE {kept}
    GROUP BY ALL
    """


def candidate_mention_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each candidate's cumulative mentions in the feed over five 15-second cycles."""
    return _mention_report(spark, data_dir, output_dir, CANDIDATES)


CANDIDATE_MENTION_REPORT_SQL = _mention_report_sql("candidates", 15)


def candidate_hashtag_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report all hashtag counts for feed tweets about candidates over five 15-second cycles."""
    return _hashtag_report(spark, data_dir, output_dir, CANDIDATES)


CANDIDATE_HASHTAG_REPORT_SQL = _hashtag_report_sql("candidates", 15, kept="true")


def party_mention_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each party's cumulative mentions in the feed over five 5-minute cycles."""
    return _mention_report(spark, data_dir, output_dir, PARTIES)


PARTY_MENTION_REPORT_SQL = _mention_report_sql("parties", 300)


def party_hashtag_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum per-window top-five hashtag counts for tweets about parties over five 5-minute cycles."""
    return _hashtag_report(spark, data_dir, output_dir, PARTIES)


PARTY_HASHTAG_REPORT_SQL = _hashtag_report_sql("parties", 300, kept="rank <= 5")


def stream_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full receiver on the unfiltered feed and return stored counts per 5-minute window.

    Both report tables and the ``parties_*`` views are also updated after every micro-batch.
    """
    receiver = Receiver(
        spark,
        resolve_job_folder(spark, output_dir),
        PARTIES,
        dictionary=load_entity_dictionary(spark, data_dir, PARTIES.name),
        view_prefix=PARTIES.name,
    )
    receiver.run(_read_feed_stream(spark, data_dir))
    return receiver.counts.read().filter("kind IN ('hashtag', 'mention')")


STREAM_REPORT_SQL = f"""
SELECT {window_start_sql(300)} AS window_start, kind, name, sum(uses)::BIGINT AS count
FROM (
    SELECT received_at, 'hashtag' AS kind, hashtag AS name, 1 AS uses
    FROM {hashtag_uses_sql(ACCEPTED_LINES)}
    UNION ALL
    SELECT received_at, 'mention', entity, mentions FROM {mentions_sql(ACCEPTED_LINES, "parties")}
)
GROUP BY ALL
"""

_NEWEST_LINES = """(
    SELECT * FROM (SELECT {window} AS window_start, text FROM accepted)
    QUALIFY window_start = max(window_start) OVER ()
)"""


def publish_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest 5-minute window's top five hashtags to the ``latest_hashtags`` view."""
    receiver = Receiver(
        spark, resolve_job_folder(spark, output_dir), PARTIES, view_prefix="latest"
    )
    receiver.run(_read_feed_stream(spark, data_dir))
    return spark.sql("SELECT window_start, hashtag, count, rank FROM latest_hashtags")


PUBLISH_LATEST_SQL = f"""
WITH accepted AS {ACCEPTED_LINES}
SELECT window_start, hashtag, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
FROM {hashtag_uses_sql(_NEWEST_LINES.format(window=window_start_sql(300)))}
GROUP BY window_start, hashtag
QUALIFY rank <= 5
"""


def view_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the ``candidates_popularity`` view for mentions in the latest 15-second window."""
    Receiver(
        spark,
        resolve_job_folder(spark, output_dir),
        CANDIDATES,
        dictionary=load_entity_dictionary(spark, data_dir, CANDIDATES.name),
        hashtags=False,
        view_prefix=CANDIDATES.name,
    ).run(_read_feed_stream(spark, data_dir))
    return spark.sql("""
        SELECT window_start, entity,
               sum(IF(matched, count, 0)) AS mentions, sum(IF(matched, 0, count)) AS other_tokens
        FROM candidates_popularity
        GROUP BY window_start, entity
        """)


VIEW_SQL_SQL = f"""
WITH accepted AS {ACCEPTED_LINES}
SELECT window_start, entity, sum(mentions)::BIGINT AS mentions,
       sum(tokens - mentions)::BIGINT AS other_tokens
FROM {entity_matches_sql(_NEWEST_LINES.format(window=window_start_sql(15)), "candidates")}
GROUP BY ALL
"""


def live_cycle_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the receiver's views for running candidate mention and hashtag totals per cycle.

    While the job runs, the ``scoreboard_*`` views expose these totals for the lines read so far.
    """
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name)
    job_folder = resolve_job_folder(spark, output_dir)
    receiver = Receiver(
        spark, job_folder, CANDIDATES, dictionary=dictionary, view_prefix="scoreboard"
    )
    receiver.run(_read_feed_stream(spark, data_dir))
    cycles_expr = f"array({', '.join(cumulative_column_names(CANDIDATES))}) AS cycles"
    return spark.sql(f"""
        SELECT report_start, before + 1L AS cycle, kind, name,
               cumulative - coalesce(get(cycles, before - 1), 0) AS added, cumulative
        FROM (
            SELECT report_start, 'mention' AS kind, entity AS name, {cycles_expr}
            FROM scoreboard_mention_report
            UNION ALL
            SELECT report_start, 'hashtag', hashtag, {cycles_expr} FROM scoreboard_hashtag_report
        )
        LATERAL VIEW posexplode(cycles) AS before, cumulative
        WHERE kind = 'mention' OR cumulative > 0
        """)


LIVE_CYCLE_TOTALS_SQL = f"""
WITH uses AS (
    SELECT received_at, 'hashtag' AS kind, hashtag AS name, 1 AS uses
    FROM {hashtag_uses_sql(ACCEPTED_LINES)}
    UNION ALL
    SELECT received_at, 'mention', entity, mentions FROM {entity_matches_sql(ACCEPTED_LINES, "candidates")}
)
SELECT report_start, cycle, kind, name, sum(if(own = cycle, uses, 0))::BIGINT AS added,
       sum(if(own <= cycle, uses, 0))::BIGINT AS cumulative
FROM (SELECT *, {window_start_sql(75)} AS report_start, {window_start_sql(15)} % 75 // 15 + 1 AS own FROM uses),
     range(1, 6) cycles(cycle)
GROUP BY report_start, cycle, kind, name
HAVING kind = 'mention' OR cumulative > 0
"""


def stream_unique_tweets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store the feed's tweets, regardless of how far apart duplicates arrive."""
    return (
        TweetDeduplicator(spark, resolve_job_folder(spark, output_dir))
        .run(_read_feed_stream(spark, data_dir))
        .tweets()
    )


def apply_delete_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove deleted tweets from a stored archive and from its hashtag and party totals."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    events = union_tweets_and_delete_notices(
        stream_table(spark, data_dir, "tweets"), _read_feed_stream(spark, data_dir)
    )
    job = DeletionTracker(spark, resolve_job_folder(spark, output_dir), dictionary)
    return job.run(events).totals.read()


APPLY_DELETE_NOTICES_SQL = f"""
SELECT kind, name, sum(if(gone, 0, uses))::BIGINT AS remaining,
       sum(if(gone, uses, 0))::BIGINT AS withdrawn
FROM (
    SELECT id, 'hashtag' AS kind, hashtag AS name, 1 AS uses FROM {hashtag_uses_sql("tweets")}
    UNION ALL
    SELECT id, 'mention', entity, mentions FROM {mentions_sql("tweets", "parties")}
)
LEFT JOIN (
    SELECT DISTINCT {json_integer_sql("$.delete.status.id")} AS id, true AS gone FROM {PARSED_LINES}
) USING (id)
GROUP BY ALL
"""
