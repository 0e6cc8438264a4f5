"""Queries on mentions of candidates, parties and other entities in the tweet archive."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.functions.times import HOUR, arrival_window
from chirptally.operators import audits, context, mentions
from chirptally.profiles import CANDIDATES, PARTIES
from chirptally.queries.inputs import load_entity_dictionary, read_tweets
from chirptally.queries.sql_parts import (
    CLEAN_TOKENS,
    CONTAINS_ALIAS,
    WORDS,
    entities_sql,
    hashtag_uses_sql,
    mentions_sql,
    entity_matches_sql,
    window_start_sql,
)


def _histogram(
    spark: SparkSession, data_dir: str, seconds: int, *profiles: str
) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    window = arrival_window(seconds)
    dictionary = load_entity_dictionary(spark, data_dir, *profiles)
    return mentions.build_match_histogram(
        mentions.count_tokens_by_entity(tweets, dictionary, window), dictionary
    )


def _histogram_sql(seconds: int, profile: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY window_start, entity ORDER BY count DESC, matched)
        AS rank
    FROM (
        SELECT window_start, entity, {CONTAINS_ALIAS} AS matched, count(*) AS count
        FROM (SELECT {window_start_sql(seconds)} AS window_start, unnest({CLEAN_TOKENS}) AS token
              FROM tweets), {entities_sql(profile)}
        GROUP BY ALL
    )"""


def candidate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank matched and unmatched token counts per candidate and 15-second window, descending."""
    return _histogram(spark, data_dir, CANDIDATES.window_seconds, CANDIDATES.name)


CANDIDATE_HISTOGRAM_SQL = _histogram_sql(15, "candidates")


def party_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank matched and unmatched token counts per party and 5-minute window, descending."""
    return _histogram(spark, data_dir, PARTIES.window_seconds, PARTIES.name)


PARTY_HISTOGRAM_SQL = _histogram_sql(300, "parties")


def ranked_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ranked token match histograms for both candidates and parties."""
    return _histogram(spark, data_dir, HOUR, CANDIDATES.name, PARTIES.name)


RANKED_HISTOGRAM_SQL = f"""
{_histogram_sql(3600, "candidates")} UNION ALL {_histogram_sql(3600, "parties")}
"""


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per party and 5-minute window, omitting zero counts."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    window = arrival_window(PARTIES.window_seconds)
    return mentions.count_mentions(
        read_tweets(spark, data_dir), dictionary, window
    ).drop("n_tweets")


MENTION_COUNTS_SQL = f"""
SELECT {window_start_sql(300)} AS window_start, entity, sum(mentions)::BIGINT AS mentions
FROM {mentions_sql("tweets", "parties")}
GROUP BY ALL
"""


def watchlist_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly mentions for the watchlist, which is too large to match one alias at a time."""
    dictionary = load_entity_dictionary(spark, data_dir, "watchlist")
    window = arrival_window(HOUR, "hour_start")
    return mentions.count_mentions(read_tweets(spark, data_dir), dictionary, window)


WATCHLIST_MENTIONS_SQL = f"""
WITH uses AS MATERIALIZED (
    SELECT delivery, {window_start_sql(3600)} AS hour_start, unnest({CLEAN_TOKENS}) AS token
    FROM (SELECT row_number() OVER () AS delivery, received_at, text FROM tweets)
),
matches AS (
    SELECT DISTINCT token, entity
    FROM (SELECT DISTINCT token FROM uses)
    JOIN (SELECT entity, unnest(aliases) AS spelling FROM {entities_sql("watchlist")})
        ON contains(token, spelling)
)
SELECT hour_start, entity, count(*) AS mentions, count(DISTINCT delivery) AS n_tweets
FROM uses JOIN matches USING (token)
GROUP BY ALL
"""


def candidate_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of candidates is mentioned in the same tweet."""
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name)
    return mentions.count_comentions(read_tweets(spark, data_dir), dictionary)


CANDIDATE_COMENTIONS_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS delivery, text FROM tweets),
naming AS (
    SELECT entity, coalesce(list(delivery) FILTER (delivery IS NOT NULL), []) AS deliveries
    FROM {entities_sql("candidates")}
    LEFT JOIN {mentions_sql("numbered", "candidates")} USING (entity)
    GROUP BY entity
)
SELECT a.entity AS entity_a, b.entity AS entity_b,
       len(a.deliveries) AS tweets_a, len(b.deliveries) AS tweets_b,
       len(list_intersect(a.deliveries, b.deliveries)) AS shared,
       coalesce(shared / nullif(tweets_a + tweets_b - shared, 0), 0) AS jaccard
FROM naming a JOIN naming b ON a.entity < b.entity
"""


def substring_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each party's matched tokens, distinguishing whole-word from substring alias matches."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return audits.find_substring_matches(read_tweets(spark, data_dir), dictionary)


SUBSTRING_MATCH_AUDIT_SQL = f"""
SELECT entity, token, count, count / sum(count) OVER (PARTITION BY entity) AS share,
       list_has_any(regexp_extract_all(token, '[a-z0-9_]+'), aliases) AS whole_word
FROM (SELECT token, count(*) AS count
      FROM (SELECT unnest({CLEAN_TOKENS}) AS token FROM tweets) GROUP BY token),
     {entities_sql("parties")}
WHERE {CONTAINS_ALIAS}
"""


def party_context_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words most overrepresented in tweets about each party versus all tweets."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return context.find_context_terms(
        read_tweets(spark, data_dir), dictionary, limit=20
    )


PARTY_CONTEXT_TERMS_SQL = f"""
WITH posts AS (SELECT list_distinct({WORDS}) AS words FROM tweets WHERE text IS NOT NULL),
about AS (
    SELECT entity, words, count(*) OVER (PARTITION BY entity) AS size
    FROM posts, {entities_sql("parties")} WHERE list_has_any(words, aliases)
),
spellings AS (SELECT unnest(aliases) AS spelling FROM {entities_sql("parties")})
SELECT entity, word, n_tweets, all_tweets, score,
       row_number() OVER (PARTITION BY entity ORDER BY excess DESC, word) AS rank
FROM (
    SELECT *, n_tweets / size - all_tweets / (SELECT count(*) FROM posts) AS score,
           n_tweets * (SELECT count(*) FROM posts) - all_tweets * size AS excess
    FROM (SELECT entity, size, word, count(*) AS n_tweets
          FROM (SELECT entity, size, unnest(words) AS word FROM about) GROUP BY ALL)
    JOIN (SELECT word, count(*) AS all_tweets
          FROM (SELECT unnest(words) AS word FROM posts) GROUP BY word) USING (word)
    WHERE NOT EXISTS (FROM spellings WHERE contains(word, spelling))
)
QUALIFY rank <= 20
"""


def hashtags_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags in tweets mentioning each candidate."""
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name)
    return context.get_top_entity_hashtags(
        read_tweets(spark, data_dir), dictionary, limit=10
    )


HASHTAGS_BY_CANDIDATE_SQL = f"""
SELECT entity, hashtag, count(*) AS count,
       row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, hashtag) AS rank
FROM {hashtag_uses_sql(mentions_sql("tweets", "candidates"))}
GROUP BY entity, hashtag
QUALIFY rank <= 10
"""


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag and party mention counts that differ between truncated and full text."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return audits.truncation_loss(read_tweets(spark, data_dir), dictionary)


TRUNCATION_LOSS_SQL = f"""
WITH versions AS (
    SELECT text, true AS shown FROM tweets
    UNION ALL
    SELECT coalesce(extended_tweet.full_text, text), false FROM tweets
)
SELECT kind, name, coalesce(sum(uses) FILTER (shown), 0)::BIGINT AS shown_count,
       coalesce(sum(uses) FILTER (NOT shown), 0)::BIGINT AS full_count
FROM (
    SELECT 'hashtag' AS kind, hashtag AS name, 1 AS uses, shown FROM {hashtag_uses_sql("versions")}
    UNION ALL
    SELECT 'mention', entity, mentions, shown FROM {entity_matches_sql("versions", "parties")}
)
GROUP BY kind, name HAVING shown_count != full_count
"""
