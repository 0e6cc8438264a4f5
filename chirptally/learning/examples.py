"""Build ``(id, words, label)`` training examples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chirptally.functions.text import (
    is_retweet,
    normalize_for_matching,
    extract_unicode_words,
)
from chirptally.operators.dictionary import EntityDictionary
from chirptally.plans.ranking import unique_top_per_group
from chirptally.plans.staging import stage


def build_tone_examples(tweets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Label each tweet with the plurality tone of its distinct ratings; null if tied or unrated."""
    votes = (
        ratings.filter("tone IS NOT NULL")
        .distinct()
        .groupBy("tweet_id", "tone")
        .count()
    )
    labels = unique_top_per_group(votes, ["tweet_id"], "tone", "count").toDF(
        "id", "label", "votes"
    )
    labelled = _deduplicate_texts_by_id(tweets).join(labels, "id", "left")
    return _as_examples(labelled)


def build_implicit_entity_examples(
    tweets: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Return non-retweets that mention at most one entity, labelled with that entity, if any.

    Tokens containing its aliases are removed to prevent label leakage, so a model has to learn
    from the context.
    """
    originals = _deduplicate_texts_by_id(tweets).filter(~is_retweet("text"))
    normalized = stage(
        originals.select("id", normalize_for_matching("text").alias("form"))
    ).frame
    matches = (
        dictionary.find(normalized, "form")
        .groupBy("id")
        .agg(
            expr("count(1) AS entities"),
            expr("min(entity) AS label"),
            expr("min(aliases) AS aliases"),
        )
    )
    context_text = expr("""array_join(filter(
            split(form, ' '),
            token -> aliases IS NULL OR NOT exists(aliases, alias -> contains(token, alias))
        ), ' ')""")
    unambiguous = normalized.join(matches, "id", "left").filter(
        "entities IS NULL OR entities = 1"
    )
    return _as_examples(unambiguous.withColumn("text", context_text))


def _as_examples(labelled: DataFrame) -> DataFrame:
    """Stage the texts, then tokenize them into ``(id, words, label)`` rows.

    Training reads its examples twice, and texts are much cheaper to store than word arrays.
    """
    texts = stage(labelled.select("id", "text", "label")).frame
    return texts.select("id", extract_unicode_words("text").alias("words"), "label")


def _deduplicate_texts_by_id(tweets: DataFrame) -> DataFrame:
    return (
        tweets.filter("text IS NOT NULL").groupBy("id").agg(expr("min(text) AS text"))
    )
