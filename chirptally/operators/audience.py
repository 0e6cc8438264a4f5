"""Audience metrics for entity mentions: authors, follower reach and post kinds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide, when

from chirptally.functions.text import is_retweet
from chirptally.functions.times import DAY, HOUR, arrival_window, floor_to
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.mentions import count_mentions, with_entity_share
from chirptally.plans.ranking import unique_top_per_group, top_per_group
from chirptally.plans.running import with_trailing_aggregates
from chirptally.plans.staging import stage


def rollup_audience(tweets: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Count mentions, tweets and exact distinct authors by hour, by day and overall.

    Each level is reported per language and across all languages. Tweets are pre-aggregated by
    author, hour and language, so only those rows are expanded into the six grouping sets.
    """
    language = expr("coalesce(lang, 'und') AS language")
    by_author = count_mentions(
        tweets, dictionary, arrival_window(HOUR, "hour"), language, "user_id"
    ).withColumn("day", floor_to("hour", DAY))
    grouping_sets = [
        ["entity", *period_cols, *language_cols]
        for period_cols in (["hour"], ["day"], [])
        for language_cols in (["language"], [])
    ]
    totals = by_author.groupingSets(
        grouping_sets, "entity", "hour", "day", "language"
    ).agg(
        expr("sum(mentions) AS mentions"),
        expr("sum(n_tweets) AS n_tweets"),
        expr("count(DISTINCT user_id) AS authors"),
    )
    return totals.selectExpr(
        "entity",
        "IF(hour IS NOT NULL, 'hour', IF(day IS NOT NULL, 'day', 'all')) AS level",
        "coalesce(hour, day, 0) AS period_start",
        "language IS NULL AS all_langs",
        "coalesce(language, '*') AS lang",
        "mentions",
        "n_tweets",
        "authors",
    )


def compute_follower_reach(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Sum followers hourly, once per tweet (``impressions``) and once per author (``reach``)."""
    posts = tweets.select(
        arrival_window(HOUR, "hour_start"),
        "user_id",
        expr("coalesce(user.followers_count, 0) AS followers"),
        "text",
    )
    by_author = (
        dictionary.mentions(posts)
        .groupBy("hour_start", "entity", "user_id")
        .agg(
            expr("count(1) AS n_tweets"),
            expr("sum(followers) AS impressions"),
            expr("max(followers) AS followers"),
        )
    )
    return by_author.groupBy("hour_start", "entity").agg(
        expr("sum(n_tweets) AS n_tweets"),
        expr("sum(impressions) AS impressions"),
        expr("count(user_id) AS authors"),
        expr("sum(IF(user_id IS NULL, 0, followers)) AS reach"),
    )


def get_top_authors(
    tweets: DataFrame, dictionary: EntityDictionary, limit: int
) -> DataFrame:
    """Return each entity's top authors by mentions, with their ``share`` among all its authors."""
    authored_tweets = tweets.filter("user_id IS NOT NULL")
    by_author = stage(count_mentions(authored_tweets, dictionary, "user_id")).frame
    top = top_per_group(by_author, ["entity"], [desc("mentions"), "user_id"], limit)
    shares = with_entity_share(top, by_author, "mentions", dictionary)
    return shares.select("entity", "user_id", "mentions", "n_tweets", "share", "rank")


def count_mentions_by_post_kind(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Count mentions in originals, replies and retweets, deduplicating tweets by id."""
    posts = tweets.groupBy("id").agg(
        expr("min(text) AS text"),
        expr("bool_or(in_reply_to_status_id IS NOT NULL) AS answers"),
    )
    kind = when(is_retweet("text"), "retweet").when(col("answers"), "reply")
    counts = count_mentions(posts, dictionary, kind.otherwise("original").alias("kind"))
    share = try_divide("mentions", F.sum("mentions").over(Window.partitionBy("entity")))
    return counts.select("entity", "kind", "n_tweets", "mentions", share.alias("share"))


def compute_account_weighted_share(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Compute hourly popularity with one vote per account, split across the entities it mentions.

    ``mention_share`` is the unweighted share of the same accounts' mentions. Where it is far above
    ``vote_share``, a few high-volume accounts are inflating an entity's popularity.
    """
    vote_expr = (
        "mentions / sum(mentions) OVER (PARTITION BY hour_start, user_id) AS vote"
    )
    votes = _count_hourly_mentions_by_author(tweets, dictionary).selectExpr(
        "*", vote_expr
    )
    totals = votes.groupBy("hour_start", "entity").agg(
        expr("sum(mentions) AS mentions"), expr("sum(vote) AS votes")
    )
    return totals.selectExpr(
        "*",
        "mentions / sum(mentions) OVER (PARTITION BY hour_start) AS mention_share",
        "votes / sum(votes) OVER (PARTITION BY hour_start) AS vote_share",
    )


def count_attention_shifts(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Count ``accounts`` per hour-to-hour transition of top entity, including self-transitions.

    An account's top entity is the one it mentions strictly more than any other in an hour.
    """
    top_entities = unique_top_per_group(
        _count_hourly_mentions_by_author(tweets, dictionary),
        ["user_id", "hour_start"],
        "entity",
        "mentions",
    )
    prev_hour_aggs = {"from_entity": F.max("entity")}
    return (
        with_trailing_aggregates(
            top_entities, ["user_id"], "hour_start", HOUR, prev_hour_aggs
        )
        .filter("from_entity IS NOT NULL")
        .groupBy("hour_start", "from_entity", expr("entity AS to_entity"))
        .agg(expr("count(1) AS accounts"))
    )


def _count_hourly_mentions_by_author(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    authored_tweets = tweets.filter("user_id IS NOT NULL")
    return count_mentions(
        authored_tweets, dictionary, arrival_window(HOUR, "hour_start"), "user_id"
    )
