"""Audits of the counting rules for spelling variants, missed matches and false positives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    bool_or,
    coalesce,
    explode,
    expr,
    lower,
    regexp_extract,
)

from chirptally.functions.text import (
    clean_tokens,
    normalize_text,
    is_hashtag,
    split_tokens,
    extract_words_from_normalized,
)
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import count_hashtags
from chirptally.operators.mentions import (
    extract_hashtags_and_mentions,
    with_entity_share,
)
from chirptally.plans.staging import stage


def find_hashtag_variants(tweets: DataFrame) -> DataFrame:
    """Group hashtags that differ only in case, accents or attached punctuation."""
    canonical = regexp_extract(
        lower(normalize_text("hashtag")), r"^#+([\p{L}\p{Nd}_]*)", 1
    )
    spellings = count_hashtags(tweets).withColumn("canonical", canonical)
    return (
        spellings.groupBy("canonical")
        .agg(
            expr("sum(count) AS count"),
            # An earlier filter would be pushed down and normalize every hashtag occurrence.
            expr("count_if(canonical != '') AS spellings"),
            expr("min_by(hashtag, struct(-count, hashtag)) AS top_spelling"),
            expr("max(count) AS top_count"),
        )
        .filter("spellings > 0")
    )


def compare_hashtag_sources(tweets: DataFrame) -> DataFrame:
    """Count each hashtag in the text, in ``entities.hashtags``, and in both for the same tweet."""
    hashtag_sources = tweets.select(
        coalesce(F.filter(split_tokens("text"), is_hashtag), array()).alias("written"),
        expr("""coalesce(
                transform(array_compact(entities.hashtags.text), name -> '#' || name), array()
            ) AS listed"""),
    )
    per_tweet = hashtag_sources.withColumn(
        "hashtag", explode(array_union("written", "listed"))
    ).selectExpr(
        "hashtag",
        "size(written) - size(array_remove(written, hashtag)) AS written",
        "size(listed) - size(array_remove(listed, hashtag)) AS listed",
    )
    return per_tweet.groupBy("hashtag").agg(
        expr("sum(written) AS in_text"),
        expr("sum(listed) AS in_entities"),
        expr("sum(least(written, listed)) AS agreed"),
    )


def truncation_loss(tweets: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Return the hashtags and entities whose counts differ between truncated and full texts."""
    # An untruncated text is scanned once and contributes to both counts.
    versions = tweets.selectExpr("""stack(2,
            text, 1, int(extended_tweet.full_text IS NULL),
            extended_tweet.full_text, 0, 1
        ) AS (text, shown, uncut)""").filter("text IS NOT NULL")
    return (
        extract_hashtags_and_mentions(versions, dictionary)
        .groupBy("kind", "name")
        .agg(
            expr("sum(uses * shown) AS shown_count"),
            expr("sum(uses * uncut) AS full_count"),
        )
        .filter("shown_count != full_count")
    )


def find_substring_matches(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Count the tokens matching each entity; ``whole_word`` is false for substring-only matches."""
    tokens = tweets.select(explode(clean_tokens("text")).alias("token"))
    matches = dictionary.find(tokens, "token")
    counts = matches.groupBy("entity", "token").agg(
        expr("count(1) AS count"),
        bool_or(
            arrays_overlap(extract_words_from_normalized("token"), "aliases")
        ).alias("whole_word"),
    )
    counts = stage(counts).frame
    shares = with_entity_share(counts, counts, "count", dictionary)
    return shares.select("entity", "token", "count", "share", "whole_word")
