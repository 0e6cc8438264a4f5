"""Approximate aggregates from sketches that can be merged without rescanning the tweets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    nth_value,
    percentile_approx,
    zeroifnull,
)

from chirptally.functions.times import HOUR, arrival_window
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import explode_hashtags
from chirptally.operators.mentions import build_entity_pairs

AUDIENCE_SCHEMA = "hour_start BIGINT, entity STRING, sketch BINARY"

# HyperLogLog with 2**15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_LOG_REGISTERS = 15

# Maximum rank error of a follower percentile, as a fraction of the row count.
_RANK_ERROR = 1 / 10_000


def build_audience_sketches(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Build an hourly HyperLogLog sketch of the users who mention each entity."""
    posts = tweets.select(arrival_window(HOUR, "hour_start"), "user_id", "text")
    mentions = dictionary.mentions(posts.filter("user_id IS NOT NULL"))
    sketch = hll_sketch_agg("user_id", _LOG_REGISTERS)
    return mentions.groupBy("hour_start", "entity").agg(sketch.alias("sketch"))


def merge_audience_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by hour and entity. A user in several sketches is counted once."""
    return sketches.groupBy("hour_start", "entity").agg(
        expr("hll_union_agg(sketch) AS sketch")
    )


def estimate_audience_growth(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` and cumulative ``authors_so_far`` per hour and entity."""
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("entity").orderBy("hour_start")
    )
    return sketches.select(
        "hour_start",
        "entity",
        hll_sketch_estimate("sketch").alias("authors"),
        hll_sketch_estimate(cumulative).alias("authors_so_far"),
    )


def estimate_audience_overlap(
    sketches: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Estimate, for each pair of entities, how many users mention either and how many both."""
    audiences = sketches.groupBy("entity").agg(expr("hll_union_agg(sketch) AS sketch"))
    pairs = build_entity_pairs(dictionary)
    for side in "ab":
        audience = audiences.selectExpr(f"entity AS entity_{side}", f"sketch AS {side}")
        pairs = pairs.join(audience, f"entity_{side}", "left")
    sizes = pairs.selectExpr(
        "entity_a",
        "entity_b",
        "hll_sketch_estimate(a) AS size_a",
        "hll_sketch_estimate(b) AS size_b",
        "hll_sketch_estimate(coalesce(hll_union(a, b), a, b)) AS either_authors",
    ).fillna(0)
    overlap = "greatest(0, least(size_a + size_b - either_authors, either_authors))"
    return sizes.selectExpr(
        "entity_a", "entity_b", "either_authors", f"{overlap} AS shared_authors"
    )


def estimate_follower_quantiles(
    tweets: DataFrame, dictionary: EntityDictionary, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of author follower counts over the tweets that mention each entity."""
    posts = tweets.selectExpr("user.followers_count AS followers", "text")
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("followers", fractions, round(1 / _RANK_ERROR))
    stats = (
        dictionary.mentions(posts.filter("followers IS NOT NULL"))
        .groupBy("entity")
        .agg(quantiles.alias("quantiles"), expr("count(1) AS n"))
    )
    by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "quantiles"
    )
    return stats.select(
        "entity", explode(by_percentile).alias("percentile", "followers"), "n"
    )


def update_heavy_hashtags(
    summary: DataFrame, tweets: DataFrame, capacity: int
) -> DataFrame:
    """Merge tweets into a heavy-hitters summary ``(hashtag, count)`` of up to ``capacity`` hashtags.

    This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). It
    never overcounts, and undercounts by at most ``1 / (capacity + 1)`` of all occurrences. An
    extra row with a null hashtag holds the exact total number of occurrences.
    """
    occurrences = explode_hashtags(tweets.select("text")).selectExpr(
        "explode(array(hashtag, NULL)) AS hashtag", "1L AS count"
    )
    merged = (
        occurrences.unionByName(summary)
        .groupBy("hashtag")
        .agg(expr("sum(count) AS count"))
    )
    order = [desc("count"), asc_nulls_first("hashtag")]
    # Keep the total row, the top ``capacity`` hashtags, and the next one, which sets the decrement.
    row_limit = capacity + 2
    unbounded_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        merged.orderBy(*order)
        .limit(row_limit)
        .withColumn(
            "excess", zeroifnull(nth_value("count", row_limit).over(unbounded_window))
        )
        .selectExpr("hashtag", "IF(hashtag IS NULL, count, count - excess) AS count")
        .filter("count > 0")
    )


def find_heavy_hashtags(
    summary: DataFrame, capacity: int, min_share: float
) -> DataFrame:
    """Return hashtags that may reach ``min_share`` of all occurrences, with the exact ``total``."""
    total = summary.filter("hashtag IS NULL").selectExpr("sum(count)").scalar()
    estimates = summary.filter("hashtag IS NOT NULL").selectExpr(
        "hashtag", "count AS estimate"
    )
    threshold = min_share - 1 / (capacity + 1)
    return estimates.withColumn("total", total).filter(
        f"estimate >= total * {threshold}D"
    )
