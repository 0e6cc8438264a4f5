"""Row-level queries: projections, tokens, keyword hits and alias matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chirptally.functions import text
from chirptally.operators import mentions, posts, tracking
from chirptally.profiles import CANDIDATES, PARTIES
from chirptally.queries.inputs import (
    load_entity_dictionary,
    load_subscriptions,
    read_tweets,
)
from chirptally.queries.sql_parts import (
    CLEAN_TOKENS,
    FLAG_TOKENS,
    CONTAINS_ALIAS,
    WORDS,
    mentions_sql,
)


def project_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each tweet's ID, follower count, text, hashtag entities and has-hashtag flag."""
    return posts.select_post_fields(read_tweets(spark, data_dir))


PROJECT_TWEETS_SQL = """
SELECT id, followers, text,
       CASE WHEN len(listed) > 0 THEN coalesce(array_to_string(listed, ' '), '') END AS hashtags,
       coalesce(len(listed) > 0, false) AS has_hashtag
FROM (
    SELECT id, text, tweets.user.followers_count AS followers,
           [item.text FOR item IN entities.hashtags] AS listed
    FROM tweets
)
"""


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each tweet's ID and text. The two main analyses only need the text."""
    return posts.select_post_fields(read_tweets(spark, data_dir)).select("id", "text")


SELECT_FIELDS_SQL = "SELECT id, text FROM tweets"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tweet into tokens on single spaces and flag the hashtags."""
    tokens = posts.explode_tokens(
        read_tweets(spark, data_dir), text.split_tokens("text")
    )
    return tokens.withColumn("is_hashtag", text.is_hashtag("token"))


TOKENIZE_SQL = """
SELECT *, starts_with(token, '#') AS is_hashtag
FROM (
    SELECT id, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS token
    FROM (SELECT id, string_split(text, ' ') AS pieces FROM tweets)
)
"""


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag occurrence with its tweet ID and position, to trace counts to tweets."""
    hashtag_tweets = read_tweets(spark, data_dir).filter("contains(text, '#')")
    tokens = posts.explode_tokens(hashtag_tweets, text.split_tokens("text"))
    return tokens.filter(text.is_hashtag("token")).withColumnRenamed("token", "hashtag")


HASHTAG_TOKENS_SQL = f"""
SELECT id, position, token AS hashtag FROM ({TOKENIZE_SQL}) WHERE is_hashtag
"""


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens used for alias matching: lowercased, without punctuation or accents."""
    return posts.explode_tokens(read_tweets(spark, data_dir), text.clean_tokens("text"))


CLEAN_TOKENS_SQL = f"""
SELECT id, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS token
FROM (SELECT id, {CLEAN_TOKENS} AS pieces FROM tweets)
"""


def match_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that mention a candidate or party, along with the matched alias."""
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name, PARTIES.name)
    return mentions.match_tokens_to_entities(read_tweets(spark, data_dir), dictionary)


MATCH_ALIASES_SQL = f"""
SELECT id, position, profile, entity,
       [spelling FOR spelling IN aliases IF contains(token, spelling)][1] AS alias
FROM ({CLEAN_TOKENS_SQL}), (FROM tracked_entities WHERE profile IN ('candidates', 'parties'))
WHERE {CONTAINS_ALIAS}
"""


def match_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that contain a candidate's name, including substring matches."""
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name)
    matches = mentions.match_tokens_to_entities(
        read_tweets(spark, data_dir), dictionary
    )
    return matches.selectExpr("id", "position", "alias AS keyword")


MATCH_KEYWORD_SQL = f"""
SELECT id, position, alias AS keyword FROM ({MATCH_ALIASES_SQL}) WHERE profile = 'candidates'
"""


def entity_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each tweet to one row per mentioned candidate or party, in a single pass."""
    dictionary = load_entity_dictionary(spark, data_dir, CANDIDATES.name, PARTIES.name)
    entity_mentions = dictionary.mentions(
        read_tweets(spark, data_dir).select("id", "text")
    )
    other_tokens = text.count_split_tokens("text") - col("mentions")
    return entity_mentions.select(
        "id", "entity", "mentions", other_tokens.alias("other_tokens")
    )


ENTITY_FANOUT_SQL = f"""
SELECT id, entity, mentions, tokens - mentions AS other_tokens
FROM ({mentions_sql("tweets", "candidates")} UNION ALL {mentions_sql("tweets", "parties")})
"""

_KEYWORD_HITS = f"""(
    SELECT id, text, profile, list_sort(list_intersect(words, lowered)) AS keywords,
           list_distinct([lower(hit) FOR hit IN list_intersect(pieces, spellings)]) AS exact
    FROM (SELECT id, text, {WORDS} AS words, {FLAG_TOKENS} AS pieces FROM tweets),
         (SELECT profile, list(keyword) AS spellings, list(lower(keyword)) AS lowered
          FROM track_keywords GROUP BY profile)
)"""


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived tweets that pass each profile's filter, with the matched keywords."""
    tracked_tweets = load_subscriptions(spark, data_dir).tracked(
        select_fields(spark, data_dir)
    )
    return tracked_tweets.selectExpr(
        "id", "profile", "text", "array_join(keywords, ',') AS keywords"
    )


TRACK_FILTER_SQL = f"""
SELECT id, profile, text, array_to_string(keywords, ',') AS keywords
FROM {_KEYWORD_HITS} hits WHERE len(hits.keywords) > 0
"""


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tracked tweet has a token that exactly matches a keyword, including case."""
    hits = load_subscriptions(spark, data_dir).hits(select_fields(spark, data_dir))
    tracked_tweets = hits.filter("size(keywords) > 0")
    return tracked_tweets.selectExpr("id", "profile", "size(exact) > 0 AS keyword_flag")


KEYWORD_FLAG_SQL = f"""
SELECT id, profile, len(exact) > 0 AS keyword_flag FROM {_KEYWORD_HITS} WHERE len(keywords) > 0
"""


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's matching tweets, tweets no other keyword matches, and exact matches."""
    return tracking.keyword_yield(
        read_tweets(spark, data_dir), load_subscriptions(spark, data_dir)
    )


KEYWORD_YIELD_SQL = f"""
SELECT profile, keyword,
       count(*) FILTER (list_contains(keywords, keyword)) AS tracked,
       count(*) FILTER (keywords = [keyword]) AS sole,
       count(*) FILTER (list_contains(exact, keyword)) AS flagged
FROM (SELECT DISTINCT profile, lower(keyword) AS keyword FROM track_keywords)
LEFT JOIN {_KEYWORD_HITS} USING (profile)
GROUP BY ALL
"""
