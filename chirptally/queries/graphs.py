"""Queries on the reply, mention, retweet and hashtag graphs."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.graph import cascades, threads
from chirptally.graph.camps import describe_camps
from chirptally.graph.components import connected_components
from chirptally.graph.edges import (
    build_hashtag_edges,
    build_mention_edges,
    build_retweet_edges,
)
from chirptally.graph.leaning import find_anchor_accounts, find_nearest_anchors
from chirptally.graph.pagerank import pagerank
from chirptally.profiles import PARTIES
from chirptally.queries.hashtags import HASHTAG_COOCCURRENCE_SQL
from chirptally.queries.inputs import load_entity_dictionary, read_tweets
from chirptally.queries.sql_parts import CONTAINS_ALIAS, entities_sql


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tweet to the root of its reply thread."""
    return threads.reply_threads(read_tweets(spark, data_dir))


REPLY_THREADS_SQL = """
WITH RECURSIVE posts AS (
    SELECT id, min(in_reply_to_status_id) FILTER (in_reply_to_status_id < id) AS parent
    FROM tweets GROUP BY id
),
ancestors AS (
    SELECT id, id AS ancestor, 0::BIGINT AS depth FROM posts
    UNION ALL
    SELECT ancestors.id, parent, depth + 1
    FROM ancestors JOIN posts ON ancestor = posts.id WHERE parent IS NOT NULL
)
SELECT *, root_id IN (SELECT id FROM posts) AS root_captured,
       count(*) OVER (PARTITION BY root_id) AS thread_size
FROM (SELECT id, min(ancestor) AS root_id, max(depth) AS depth FROM ancestors GROUP BY id)
"""


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns as connected components of hashtags with Jaccard similarity >= 0.1."""
    edges = build_hashtag_edges(read_tweets(spark, data_dir), min_percent=10)
    return connected_components(edges).toDF(
        "hashtag", "cluster", "cluster_size", "links"
    )


HASHTAG_CLUSTERS_SQL = f"""
WITH RECURSIVE strong AS (
    SELECT unnest([hashtag_a, hashtag_b]) AS hashtag, unnest([hashtag_b, hashtag_a]) AS neighbour
    FROM ({HASHTAG_COOCCURRENCE_SQL}) WHERE 10 * shared >= tweets_a + tweets_b - shared
),
reachable AS (
    SELECT hashtag, hashtag AS reached FROM strong
    UNION
    SELECT reachable.hashtag, neighbour FROM reachable JOIN strong ON reached = strong.hashtag
)
SELECT hashtag, min(reached) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM strong WHERE strong.hashtag = reachable.hashtag) AS links
FROM reachable
GROUP BY hashtag
"""


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the graph of mentions, replies and retweets."""
    edges = build_mention_edges(read_tweets(spark, data_dir))
    return pagerank(edges, iterations=20).toDF("user_id", "score", "mentioned_by")


ACCOUNT_INFLUENCE_SQL = """
WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS fanout
    FROM (SELECT DISTINCT user_id AS source, unnest(entities.user_mentions).id AS target
          FROM tweets)
    WHERE source != target
),
accounts AS (
    SELECT user_id, count(*) OVER () AS n, user_id IN (SELECT source FROM edges) AS links_out
    FROM (SELECT source AS user_id FROM edges UNION SELECT target FROM edges)
),
scores AS (
    SELECT *, 1 / n AS score, 0 AS iteration FROM accounts
    UNION ALL
    SELECT user_id, n, links_out,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(links_out, 0, score)) OVER () / n),
           iteration + 1
    FROM scores LEFT JOIN (
        SELECT target AS user_id, sum(score / fanout) AS received
        FROM scores JOIN edges ON scores.user_id = source GROUP BY target
    ) USING (user_id)
    WHERE iteration < 20
)
SELECT user_id, score, (SELECT count(*) FROM edges WHERE target = user_id) AS mentioned_by
FROM scores WHERE iteration = 20
"""


def account_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account the party of its nearest anchor account in the retweet graph."""
    tweets = read_tweets(spark, data_dir)
    anchors = find_anchor_accounts(
        tweets, load_entity_dictionary(spark, data_dir, PARTIES.name)
    )
    return find_nearest_anchors(build_retweet_edges(tweets), anchors).withColumnRenamed(
        "node", "user_id"
    )


ACCOUNT_LEANING_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT user_id AS source, entities.user_mentions[1].id AS target
    FROM tweets WHERE starts_with(text, 'RT @') AND user_id IS NOT NULL
),
anchors AS (
    SELECT user_id, min(entity) AS entity
    FROM (SELECT user_id, lower(tweets.user.screen_name) AS token
          FROM tweets WHERE tweets.user.verified AND user_id IS NOT NULL), {entities_sql("parties")}
    WHERE {CONTAINS_ALIAS}
    GROUP BY user_id HAVING count(DISTINCT entity) = 1
),
distances(user_id, entity, hops) USING KEY (user_id, entity) AS (
    SELECT user_id, entity, 0::BIGINT FROM anchors
    UNION ALL
    SELECT DISTINCT source, entity, hops + 1
    FROM distances JOIN edges ON target = user_id
    WHERE NOT EXISTS (
        FROM recurring.distances known
        WHERE known.user_id = source AND known.entity = distances.entity
    )
)
SELECT user_id, min(entity) AS entity, hops, count(*) > 1 AS contested
FROM (FROM distances QUALIFY hops = min(hops) OVER (PARTITION BY user_id))
GROUP BY user_id, hops
"""


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the retweet graph and find each community's typical hashtags.

    Returns one row per account that retweets or is retweeted: ``user_id``, its community
    (``camp``) and ``camp_size``, its incoming and outgoing ``retweets``, the fraction of those
    within the community (``inside_share``), and the community's ``typical_hashtags``. The number
    of communities is inferred from the data.
    """
    tweets = read_tweets(spark, data_dir)
    return describe_camps(tweets, build_retweet_edges(tweets), hashtag_limit=5)


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each retweet to its original tweet, with the cascade size and retweet delay."""
    return cascades.retweet_cascades(read_tweets(spark, data_dir))


RETWEET_CASCADES_SQL = """
WITH arrivals AS (SELECT id, epoch_us(min(received_at)) // 1000 AS ms FROM tweets GROUP BY id),
retweets AS (
    SELECT id, entities.user_mentions[1].id AS author, text[strpos(text, ': ') + 2:] AS body
    FROM tweets WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: ')
),
originals AS (
    SELECT id AS original_id, user_id AS author, coalesce(extended_tweet.full_text, text) AS content
    FROM tweets WHERE NOT starts_with(text, 'RT @')
),
traced AS (
    SELECT id, max(original_id) AS original_id FROM retweets JOIN originals USING (author)
    WHERE original_id < id
      AND (content = body OR ends_with(body, '…') AND starts_with(content, left(body, -1)))
    GROUP BY id
)
SELECT * FROM (SELECT DISTINCT id FROM retweets)
LEFT JOIN (
    SELECT traced.id, original_id,
           row_number() OVER (PARTITION BY original_id ORDER BY traced.id) AS position,
           count(*) OVER (PARTITION BY original_id) AS cascade_size, own.ms - first.ms AS delay_ms
    FROM traced JOIN arrivals own USING (id) JOIN arrivals first ON first.id = original_id
) USING (id)
"""
