"""Build ``(source, target)`` edge lists from tweets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chirptally.functions.text import is_retweet
from chirptally.operators.cooccurrence import count_cooccurrences


def build_mention_edges(tweets: DataFrame) -> DataFrame:
    """Build distinct edges from each account to the others it mentions, replies to or retweets."""
    target = "explode(entities.user_mentions.id) AS target"
    return (
        tweets.selectExpr("user_id AS source", target)
        .filter("source != target")
        .distinct()
    )


def build_retweet_edges(tweets: DataFrame) -> DataFrame:
    """Build edges from each account to the others it retweets, weighted by retweet count."""
    retweets = tweets.filter(is_retweet("text")).selectExpr(
        "id", "user_id AS source", "get(entities.user_mentions.id, 0) AS target"
    )
    by_pair = retweets.filter("source != target").groupBy("source", "target")
    return by_pair.agg(expr("count(DISTINCT id) AS weight"))


def build_hashtag_edges(tweets: DataFrame, min_percent: int) -> DataFrame:
    """Link hashtags whose tweet sets have a Jaccard similarity of ``min_percent``% or more."""
    meets_threshold = f"100 * shared >= {min_percent} * (tweets_a + tweets_b - shared)"
    similar_pairs = count_cooccurrences(tweets).pairs.filter(meets_threshold)
    return similar_pairs.selectExpr("hashtag_a AS source", "hashtag_b AS target")
