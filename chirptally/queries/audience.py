"""Exact and approximate queries on the accounts that mention each entity."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.jobs.audience import AudienceSketches
from chirptally.operators import amplification, audience, automation, sketches
from chirptally.profiles import PARTIES
from chirptally.queries.inputs import (
    load_entity_dictionary,
    resolve_job_folder,
    read_tweets,
)
from chirptally.queries.sql_parts import mentions_sql, window_start_sql


def mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count party mentions, tweets and authors by hour, day and all time, per language and overall."""
    return audience.rollup_audience(
        read_tweets(spark, data_dir),
        load_entity_dictionary(spark, data_dir, PARTIES.name),
    )


MENTION_ROLLUP_SQL = f"""
SELECT entity, level,
       CASE level WHEN 'hour' THEN {window_start_sql(3600)} WHEN 'day' THEN {window_start_sql(86400)} ELSE 0 END
           AS period_start,
       all_langs, CASE WHEN all_langs THEN '*' ELSE coalesce(lang, 'und') END AS lang,
       sum(mentions)::BIGINT AS mentions, count(*) AS n_tweets, count(DISTINCT user_id) AS authors
FROM {mentions_sql("tweets", "parties")},
     unnest(['hour', 'day', 'all']) levels(level), unnest([true, false]) scopes(all_langs)
GROUP BY ALL
"""


def follower_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly impressions and reach per party from the authors' follower counts."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return audience.compute_follower_reach(read_tweets(spark, data_dir), dictionary)


FOLLOWER_REACH_SQL = f"""
SELECT hour_start, entity, count(*) AS n_tweets, sum(followers)::BIGINT AS impressions,
       count(DISTINCT user_id) AS authors,
       coalesce(sum(followers) FILTER (place = 1 AND user_id IS NOT NULL), 0)::BIGINT AS reach
FROM (
    SELECT {window_start_sql(3600)} AS hour_start, entity, user_id,
           coalesce(naming.user.followers_count, 0) AS followers,
           row_number() OVER (PARTITION BY hour_start, entity, user_id ORDER BY followers DESC)
               AS place
    FROM {mentions_sql("tweets", "parties")} naming
)
GROUP BY ALL
"""


def mentions_by_post_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each party's mentions in originals, replies and retweets, after deduplicating tweets."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return audience.count_mentions_by_post_kind(
        read_tweets(spark, data_dir), dictionary
    )


MENTIONS_BY_POST_KIND_SQL = f"""
WITH distinct_posts AS (
    SELECT min(text) AS text,
           CASE WHEN starts_with(min(text), 'RT @') THEN 'retweet'
                WHEN count(in_reply_to_status_id) > 0 THEN 'reply' ELSE 'original' END AS kind
    FROM tweets GROUP BY id
)
SELECT *, mentions / sum(mentions) OVER (PARTITION BY entity) AS share
FROM (
    SELECT entity, kind, count(*) AS n_tweets, sum(mentions)::BIGINT AS mentions
    FROM {mentions_sql("distinct_posts", "parties")} GROUP BY ALL
)
"""


def top_authors_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts that mention each party most, with their share of its mentions."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return audience.get_top_authors(read_tweets(spark, data_dir), dictionary, limit=10)


TOP_AUTHORS_BY_PARTY_SQL = f"""
SELECT *, mentions / sum(mentions) OVER (PARTITION BY entity) AS share,
       row_number() OVER (PARTITION BY entity ORDER BY mentions DESC, user_id) AS rank
FROM (
    SELECT entity, user_id, sum(mentions)::BIGINT AS mentions, count(*) AS n_tweets
    FROM {mentions_sql("tweets", "parties")} WHERE user_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
"""


_HOURLY_BY_AUTHOR = f"""(
    SELECT {window_start_sql(3600)} AS hour_start, user_id, entity, sum(mentions) AS mentions
    FROM {mentions_sql("tweets", "parties")} WHERE user_id IS NOT NULL GROUP BY ALL
)"""


def account_weighted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly party share, weighting accounts equally so heavy posters cannot inflate it."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return audience.compute_account_weighted_share(
        read_tweets(spark, data_dir), dictionary
    )


ACCOUNT_WEIGHTED_SHARE_SQL = f"""
WITH by_author AS {_HOURLY_BY_AUTHOR}
SELECT hour_start, entity, sum(mentions)::BIGINT AS mentions, sum(mentions / own) AS votes,
       sum(mentions) / min(overall) AS mention_share, votes / min(accounts) AS vote_share
FROM by_author
NATURAL JOIN (SELECT hour_start, user_id, sum(mentions) AS own FROM by_author GROUP BY ALL)
NATURAL JOIN (SELECT hour_start, sum(mentions) AS overall, count(DISTINCT user_id) AS accounts
              FROM by_author GROUP BY ALL)
GROUP BY hour_start, entity
"""


def attention_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by the transition in their most-mentioned party between consecutive hours."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return audience.count_attention_shifts(read_tweets(spark, data_dir), dictionary)


ATTENTION_SHIFTS_SQL = f"""
WITH favourites AS (
    SELECT * FROM {_HOURLY_BY_AUTHOR}
    QUALIFY count(*) OVER (PARTITION BY user_id, hour_start ORDER BY mentions DESC) = 1
)
SELECT later.hour_start, earlier.entity AS from_entity, later.entity AS to_entity,
       count(*) AS accounts
FROM favourites earlier JOIN favourites later
    ON later.user_id = earlier.user_id AND later.hour_start = earlier.hour_start + 3600
GROUP BY ALL
"""


def top_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's ten most retweeted texts, which drive many hashtag and mention counts."""
    return amplification.get_top_retweets(read_tweets(spark, data_dir), limit=10)


TOP_RETWEETS_SQL = f"""
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY retweets DESC, text) AS rank,
       text, split_part(text[5:], ':', 1) AS original_author, retweets, retweeters
FROM (
    SELECT {window_start_sql(3600)} AS hour_start, text,
           count(DISTINCT id) AS retweets, count(DISTINCT user_id) AS retweeters
    FROM tweets WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+:') GROUP BY ALL
)
QUALIFY rank <= 10
"""


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-retweet messages posted by three or more accounts, at most ten minutes apart."""
    return amplification.detect_copy_paste_bursts(
        read_tweets(spark, data_dir), gap_seconds=600, min_authors=3
    )


COPY_PASTE_CAMPAIGNS_SQL = """
WITH posts AS (
    SELECT id, user_id, epoch_us(received_at) AS arrival, array_to_string([
        piece FOR piece IN string_split(text, ' ')
        IF piece != '' AND NOT starts_with(piece, '@') AND NOT starts_with(piece, 'http')
    ], ' ') AS message
    FROM tweets WHERE user_id IS NOT NULL AND NOT starts_with(text, 'RT @')
),
spaced AS (
    SELECT *, arrival - lag(arrival, 1, arrival) OVER (PARTITION BY message ORDER BY arrival) AS gap
    FROM posts WHERE message != ''
)
SELECT message, make_timestamp(min(arrival)) AS first_seen,
       make_timestamp(max(arrival)) AS last_seen,
       count(DISTINCT user_id) AS authors, count(DISTINCT id) AS n_tweets
FROM (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY message ORDER BY arrival)
        AS burst
    FROM spaced
)
GROUP BY message, burst HAVING authors >= 3
"""


def _build_audience_sketches(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AudienceSketches:
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    audience_sketches = AudienceSketches(
        spark, resolve_job_folder(spark, output_dir), dictionary
    )
    audience_sketches.add(read_tweets(spark, data_dir))
    return audience_sketches


def approx_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the hourly and cumulative number of distinct accounts that mention each party."""
    return _build_audience_sketches(spark, data_dir, output_dir).growth()


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of parties."""
    return _build_audience_sketches(spark, data_dir, output_dir).overlap()


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower quantiles per party to show whether small or large accounts mention it."""
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return sketches.estimate_follower_quantiles(
        read_tweets(spark, data_dir), dictionary, [25, 50, 75, 90, 99]
    )


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return automation signals per account and party mentions with and without suspected bots.

    Rows whose ``kind`` is ``account`` contain the signals, ``score`` and ``suspect``. Rows whose
    ``kind`` is ``party`` contain ``mentions`` and ``without_suspects``.
    """
    tweets = read_tweets(spark, data_dir)
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    scores_df = automation.compute_automation_scores(tweets)
    accounts_df = scores_df.selectExpr(
        "'account' AS kind", "string(user_id) AS name", "*"
    )
    counts_df = automation.count_mentions_without_suspects(
        tweets, scores_df, dictionary
    )
    parties_df = counts_df.selectExpr("'party' AS kind", "entity AS name", "*")
    return accounts_df.unionByName(parties_df, allowMissingColumns=True).drop(
        "user_id", "entity"
    )
