"""Counting the mentions of a dictionary's entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from chirptally.functions.text import (
    is_hashtag,
    normalize_for_matching,
    count_split_tokens,
    split_tokens,
)
from chirptally.operators.dictionary import EntityDictionary, first_matching_alias
from chirptally.operators.posts import explode_tokens
from chirptally.plans.joins import broadcast_if_small, join_lookup
from chirptally.plans.staging import stage


def count_mentions(
    df: DataFrame, dictionary: EntityDictionary, *keys: Column | str
) -> DataFrame:
    """Count ``mentions`` and matching rows (``n_tweets``) by ``keys`` and mentioned entity."""
    projected = df.select(*keys, "text")
    return (
        dictionary.mentions(projected)
        .groupBy(*projected.columns[:-1], "entity")
        .agg(expr("sum(mentions) AS mentions"), expr("count(1) AS n_tweets"))
    )


def extract_hashtags_and_mentions(
    df: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Extract hashtags and mentions in one pass, as rows with ``kind``, ``name`` and ``uses``."""
    matches = dictionary.find_and_keep(
        df.withColumn("_form", normalize_for_matching("text")), "_form"
    )
    # Each input row also appears once with a null entity; hashtags are extracted from that row.
    names = when(isnotnull("entity"), array("entity"))
    names = names.when(expr("contains(text, '#')"), split_tokens("text"))
    return (
        matches.withColumn("name", explode(names))
        .filter(isnotnull("entity") | is_hashtag("name"))
        .withColumn("kind", expr("IF(entity IS NULL, 'hashtag', 'mention')"))
        .select(*df.columns, "kind", "name", expr("coalesce(mentions, 1) AS uses"))
    )


def match_tokens_to_entities(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Return one row per token and matched entity, with the first matching ``alias``."""
    matches = dictionary.find(
        explode_tokens(tweets, split_tokens(normalize_for_matching("text"))), "token"
    )
    return matches.select(
        "id",
        "position",
        "profile",
        "entity",
        first_matching_alias("token").alias("alias"),
    )


def count_tokens_by_entity(
    tweets: DataFrame, dictionary: EntityDictionary, window: Column
) -> DataFrame:
    """Count the matching ``tokens`` per window and ``entity`` in a single pass.

    The row with a null ``entity`` holds the window's total token count.
    """
    texts = tweets.filter("text IS NOT NULL").select(
        window,
        normalize_for_matching("text").alias("form"),
        count_split_tokens("text").alias("tokens"),
    )
    by_entity = dictionary.find_and_keep(texts, "form").groupBy(
        "window_start", "entity"
    )
    return by_entity.agg(expr("sum(IF(entity IS NULL, tokens, mentions)) AS tokens"))


def build_match_histogram(
    token_counts: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Count matched and unmatched tokens per window and entity.

    ``token_counts`` comes from :func:`count_tokens_by_entity`. The larger bucket has ``rank`` 1,
    with ties going to the unmatched tokens. Empty buckets are omitted.
    """
    match_counts = (
        dictionary.share_out(token_counts.withColumn("is_total", isnull("entity")))
        .groupBy("window_start", "entity")
        .agg(
            expr("sum(IF(is_total, 0, tokens)) AS hits"),
            expr("sum(IF(is_total, tokens, -tokens)) AS others"),
        )
    )
    return match_counts.selectExpr(
        "window_start",
        "entity",
        """stack(2,
            true, hits, IF(hits > others, 1L, 2L),
            false, others, IF(hits > others, 2L, 1L)
        ) AS (matched, count, rank)""",
    ).filter("count > 0")


def with_entity_share(
    df: DataFrame, full_df: DataFrame, value_col: str, dictionary: EntityDictionary
) -> DataFrame:
    """Add ``share``: each row's ``value_col`` divided by its entity's total in ``full_df``."""
    totals = full_df.groupBy("entity").agg(F.sum(value_col).alias("_total"))
    joined = join_lookup(df, totals, ["entity"], dictionary.size)
    return joined.withColumn("share", try_divide(value_col, "_total")).drop("_total")


def build_entity_pairs(dictionary: EntityDictionary) -> DataFrame:
    """Return every pair of entities with ``entity_a < entity_b``, for comparison reports."""
    left_entities = dictionary.entries.selectExpr("entity AS entity_a")
    return dictionary.for_each_entity(left_entities, "entity_b").filter(
        "entity_a < entity_b"
    )


def count_comentions(tweets: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Count the tweets mentioning each and both entities of a pair, with the Jaccard index."""
    normalized = tweets.select(normalize_for_matching("text").alias("form"))
    matches = dictionary.find(normalized, "form").selectExpr(
        "form", "entity AS entity_a"
    )
    comentions = dictionary.find(matches, "form").selectExpr(
        "entity_a", "entity AS entity_b"
    )
    pair_counts = (
        comentions.filter("entity_a <= entity_b")
        .groupBy("entity_a", "entity_b")
        .count()
    )
    pair_counts = stage(pair_counts).frame
    # An entity pairs with itself in every tweet that mentions it, so self-pairs give its total.
    self_pairs = pair_counts.filter("entity_a = entity_b")
    report = build_entity_pairs(dictionary).join(
        pair_counts, ["entity_a", "entity_b"], "left"
    )
    for side in "ab":
        totals = self_pairs.selectExpr(f"entity_{side}", f"count AS tweets_{side}")
        report = report.join(
            broadcast_if_small(totals, dictionary.size), f"entity_{side}", "left"
        )
    return report.fillna(0).selectExpr(
        "entity_a",
        "entity_b",
        "tweets_a",
        "tweets_b",
        "count AS shared",
        "coalesce(try_divide(count, tweets_a + tweets_b - count), 0D) AS jaccard",
    )
