"""Hashtag pairs that co-occur in at least two tweets.

A tweet is a distinct id with the hashtags of all its deliveries, so one id can have any number of
them. Hashtags that occur in only one tweet cannot be in such a pair and are pruned first. Pairs are
then enumerated only within *narrow* tweets, which bounds the work per tweet. *Wide* tweets are
still counted exactly, by looking up candidate pairs in them instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from chirptally.operators.hashtags import explode_hashtags
from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import StagedResult, stage, staging_scope

# A tweet with more distinct hashtags than this is wide. No single ordinary-length post exceeds it.
NARROW_HASHTAGS = 1024


@dataclass(frozen=True)
class Cooccurrence:
    """``pairs`` has ``hashtag_a``, ``hashtag_b``, ``shared``, ``tweets_a`` and ``tweets_b``."""

    pairs: DataFrame
    tagged_tweets: int

    def with_lift(self) -> DataFrame:
        """Return the pairs with ``lift``: observed co-occurrences over those expected by chance."""
        lift = f"double(shared) * {self.tagged_tweets} / (double(tweets_a) * tweets_b)"
        return self.pairs.withColumn("lift", expr(lift))


def count_cooccurrences(
    tweets: DataFrame, narrow_hashtags: int = NARROW_HASHTAGS
) -> Cooccurrence:
    """Count the tweets that contain each hashtag pair, and each of its two hashtags."""
    occurrences = explode_hashtags(tweets.select("id", "text"))
    with staging_scope() as keep:
        deduplicated = stage(occurrences.select("id", "hashtag").distinct()).frame
        tagged_tweets = deduplicated.select("id").distinct().count()
        totals = keep(
            stage(deduplicated.groupBy("hashtag").count().filter("count >= 2"))
        )
        holdings = stage(
            join_lookup(deduplicated, totals.frame, ["hashtag"], totals.size, "semi")
        ).frame
        hashtags_per_tweet = holdings.groupBy("id").count()
        wide_ids = stage(
            hashtags_per_tweet.filter(f"count > {narrow_hashtags}").select("id")
        )
        if wide_ids.rows:
            pair_counts = _count_pairs_with_wide_tweets(holdings, wide_ids)
        else:
            pair_counts = _count_within_tweets(holdings)
        pairs = keep(stage(pair_counts.filter("shared >= 2"))).frame
    for side in "ab":
        lookup = totals.frame.selectExpr(
            f"hashtag AS hashtag_{side}", f"count AS tweets_{side}"
        )
        pairs = join_lookup(pairs, lookup, [f"hashtag_{side}"], totals.size)
    columns = ["hashtag_a", "hashtag_b", "shared", "tweets_a", "tweets_b"]
    return Cooccurrence(pairs.select(*columns), tagged_tweets)


def _count_within_tweets(holdings: DataFrame) -> DataFrame:
    """Count pairs in narrow tweets. Identical hashtag sets, as in retweets, are exploded once."""
    hashtag_sets = holdings.groupBy("id").agg(
        expr("sort_array(collect_list(hashtag)) AS hashtags")
    )
    set_counts = hashtag_sets.filter("size(hashtags) >= 2").groupBy("hashtags").count()
    return (
        set_counts.selectExpr("*", "posexplode(hashtags) AS (offset, hashtag_a)")
        .selectExpr(
            "count", "hashtag_a", "slice(hashtags, offset + 2, size(hashtags)) AS later"
        )
        .transform(_repartition_for_explode)
        .selectExpr("count", "hashtag_a", "explode(later) AS hashtag_b")
        .groupBy("hashtag_a", "hashtag_b")
        .agg(expr("sum(count) AS shared"))
    )


def _count_pairs_with_wide_tweets(
    holdings: DataFrame, wide_ids: StagedResult
) -> DataFrame:
    """Return exact counts for a superset of the pairs that occur in at least two tweets.

    Such a pair occurs either in a narrow tweet or in the overlap of two wide ones. Only those
    candidates are looked up in the wide tweets.
    """
    pair_cols = ["hashtag_a", "hashtag_b"]
    narrow = join_lookup(holdings, wide_ids.frame, ["id"], wide_ids.size, "anti")
    wide = stage(join_lookup(holdings, wide_ids.frame, ["id"], wide_ids.size, "semi"))
    overlap_pairs = _get_overlap_pairs(wide).withColumn("shared", lit(0))
    candidates = _count_within_tweets(narrow).unionByName(overlap_pairs)
    candidates = stage(
        candidates.groupBy(*pair_cols).agg(expr("sum(shared) AS shared"))
    ).frame

    wide_a = wide.frame.withColumnRenamed("hashtag", "hashtag_a")
    wide_b = wide.frame.withColumnRenamed("hashtag", "hashtag_b")
    matched_a = stage(
        join_lookup(candidates.select(*pair_cols), wide_a, ["hashtag_a"], wide.size)
    )
    matched_both = join_lookup(matched_a.frame, wide_b, ["id", "hashtag_b"], wide.size)
    return (
        candidates.unionByName(matched_both.selectExpr(*pair_cols, "1L AS shared"))
        .groupBy(*pair_cols)
        .agg(expr("sum(shared) AS shared"))
    )


def _get_overlap_pairs(wide: StagedResult) -> DataFrame:
    """Return each wide tweet's pairs, using only hashtags that also occur in another wide tweet."""
    common = (
        wide.frame.groupBy("hashtag").count().filter("count >= 2").select("hashtag")
    )
    overlaps = stage(join_lookup(wide.frame, common, ["hashtag"], wide.size))
    left = _repartition_for_explode(overlaps.frame).withColumnRenamed(
        "hashtag", "hashtag_a"
    )
    right = overlaps.frame.withColumnRenamed("hashtag", "hashtag_b")
    pairs = join_lookup(left, right, ["id"], overlaps.size)
    return pairs.filter("hashtag_a < hashtag_b").select("hashtag_a", "hashtag_b")


def _repartition_for_explode(rows: DataFrame) -> DataFrame:
    """Spread rows across all shuffle partitions before a fan-out, even if the input is small."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *rows.columns)
