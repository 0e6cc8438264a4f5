"""Hashtag queries on the tweet archive."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.functions.times import HOUR, arrival_window
from chirptally.operators import audits, hashtag_trends, hashtags
from chirptally.operators.cooccurrence import count_cooccurrences
from chirptally.profiles import CANDIDATES, PARTIES, Profile
from chirptally.queries.inputs import read_tweets
from chirptally.queries.sql_parts import (
    fold_text_sql,
    hashtag_uses_sql,
    window_start_sql,
)


def _window_counts(spark: SparkSession, data_dir: str, profile: Profile) -> DataFrame:
    window = arrival_window(profile.window_seconds)
    return hashtags.count_hashtags(read_tweets(spark, data_dir), window)


def _ranked_hashtag_counts_sql(seconds: int) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank
        FROM (SELECT {window_start_sql(seconds)} AS window_start, hashtag, count(*) AS count
              FROM {hashtag_uses_sql("tweets")} GROUP BY ALL)
    )"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each hashtag per 15-second window."""
    return _window_counts(spark, data_dir, CANDIDATES)


HASHTAG_COUNTS_SQL = (
    f"SELECT window_start, hashtag, count FROM {_ranked_hashtag_counts_sql(15)}"
)


def ranked_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by count within each 15-second window."""
    return hashtags.rank_hashtags(
        _window_counts(spark, data_dir, CANDIDATES), "window_start"
    )


RANKED_HASHTAGS_SQL = f"SELECT * FROM {_ranked_hashtag_counts_sql(15)}"


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent hashtags in each 5-minute window."""
    return hashtags.top_hashtags(
        _window_counts(spark, data_dir, PARTIES), PARTIES.top_hashtags
    )


TOP_HASHTAGS_SQL = f"SELECT * FROM {_ranked_hashtag_counts_sql(300)} WHERE rank <= 5"


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's total count, number of distinct 15-second windows and overall rank."""
    totals = hashtags.sum_window_counts(_window_counts(spark, data_dir, CANDIDATES))
    return hashtags.rank_hashtags(totals)


HASHTAG_TOTALS_SQL = f"""
SELECT hashtag, count(*) AS count, count(DISTINCT {window_start_sql(15)}) AS windows,
       row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
FROM {hashtag_uses_sql("tweets")}
GROUP BY hashtag
"""


def top_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each 5-minute window's top-five counts, with full totals to show the undercount."""
    return hashtags.sum_top_hashtags(
        _window_counts(spark, data_dir, PARTIES), PARTIES.top_hashtags
    )


TOP_HASHTAG_TOTALS_SQL = f"""
SELECT hashtag, sum(count) FILTER (rank <= 5)::BIGINT AS count,
       count(*) FILTER (rank <= 5) AS windows, sum(count)::BIGINT AS full_count
FROM {_ranked_hashtag_counts_sql(300)}
GROUP BY hashtag HAVING windows > 0
"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trending hashtags per 5-minute window, relative to the previous hour."""
    counts = _window_counts(spark, data_dir, PARTIES)
    return hashtag_trends.get_trending_hashtags(
        counts, lookback_seconds=HOUR, min_count=2, limit=5
    )


TRENDING_HASHTAGS_SQL = f"""
WITH counts AS (SELECT window_start, hashtag, count FROM {_ranked_hashtag_counts_sql(300)}),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(count), 0)::BIGINT FROM counts earlier
        WHERE earlier.hashtag = counts.hashtag
          AND counts.window_start - earlier.window_start BETWEEN 1 AND 3600
    ) AS previous
    FROM counts WHERE count >= 2
)
SELECT *, count / (previous + 1) AS score,
       row_number() OVER (PARTITION BY window_start ORDER BY score DESC, count DESC, hashtag)
           AS rank
FROM compared
QUALIFY rank <= 5
"""


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's first user and its first, peak, median and last windows."""
    return hashtag_trends.compute_lifecycles(
        read_tweets(spark, data_dir), PARTIES.window_seconds
    )


HASHTAG_LIFECYCLE_SQL = f"""
SELECT hashtag, count(*) AS count, min(window_start) AS first_window,
       max(window_start) AS last_window,
       first(window_start ORDER BY in_window DESC, window_start) AS peak_window,
       max(in_window) AS peak_count,
       list_sort(list(window_start))[(count(*) + 1) // 2] AS half_window,
       first(user_id ORDER BY received_at, user_id) FILTER (user_id IS NOT NULL) AS first_user_id
FROM (
    SELECT hashtag, received_at, user_id, {window_start_sql(300)} AS window_start,
           count(*) OVER (PARTITION BY hashtag, window_start) AS in_window
    FROM {hashtag_uses_sql("tweets")}
)
GROUP BY hashtag
"""


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two tweets, with their lift."""
    return count_cooccurrences(read_tweets(spark, data_dir)).with_lift()


HASHTAG_COOCCURRENCE_SQL = f"""
WITH holdings AS (
    SELECT id, hashtag, count(*) OVER (PARTITION BY hashtag) AS holders
    FROM (SELECT DISTINCT id, hashtag FROM {hashtag_uses_sql("tweets")})
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS shared,
       a.holders AS tweets_a, b.holders AS tweets_b,
       count(*) * (SELECT count(DISTINCT id) FROM holdings) / (a.holders * b.holders) AS lift
FROM holdings a JOIN holdings b ON a.id = b.id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.holders, b.holders HAVING count(*) >= 2
"""


def hashtag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hashtag counts across variants that differ in case, accents or punctuation."""
    return audits.find_hashtag_variants(read_tweets(spark, data_dir))


HASHTAG_VARIANTS_SQL = rf"""
SELECT regexp_extract(lower({fold_text_sql("ltrim(hashtag, '#')")}), '^[\pL\p{{Nd}}_]*') AS canonical,
       sum(uses)::BIGINT AS count, count(*) AS spellings,
       first(hashtag ORDER BY uses DESC, hashtag) AS top_spelling, max(uses) AS top_count
FROM (SELECT hashtag, count(*) AS uses FROM {hashtag_uses_sql("tweets")} GROUP BY hashtag)
WHERE canonical != ''
GROUP BY canonical
"""


def hashtag_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hashtags tokenized from the tweet text with those in ``entities.hashtags``."""
    return audits.compare_hashtag_sources(read_tweets(spark, data_dir))


HASHTAG_SOURCE_AUDIT_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS delivery, text, entities FROM tweets),
uses AS (
    SELECT delivery, hashtag, 1 AS written, 0 AS listed FROM {hashtag_uses_sql("numbered")}
    UNION ALL
    SELECT delivery, '#' || unnest(entities.hashtags).text, 0, 1 FROM numbered
)
SELECT hashtag, sum(written)::BIGINT AS in_text, sum(listed)::BIGINT AS in_entities,
       sum(least(written, listed))::BIGINT AS agreed
FROM (
    SELECT delivery, hashtag, sum(written) AS written, sum(listed) AS listed
    FROM uses WHERE hashtag IS NOT NULL GROUP BY ALL
)
GROUP BY hashtag
"""
