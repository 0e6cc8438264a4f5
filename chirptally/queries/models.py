"""Queries that train a model on the tweet archive and apply it."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.learning import suggestions
from chirptally.learning.classifier import WordClassifier
from chirptally.learning.examples import (
    build_implicit_entity_examples,
    build_tone_examples,
)
from chirptally.learning.topics import fit_topics, compute_topic_volumes
from chirptally.operators.context import compute_tone_balance
from chirptally.profiles import PARTIES
from chirptally.queries.inputs import (
    load_entity_dictionary,
    resolve_job_folder,
    load_subscriptions,
    read_tweets,
)
from chirptally.sources.tables import read_table


def tone_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tone (sentiment) classifier on manual labels and predict the tone of every tweet.

    Returns one row per tweet: ``id``, ``split``, the manual ``label`` and the ``predicted`` tone.
    The model and a test accuracy report are saved in ``output_dir``.
    """
    examples = build_tone_examples(
        read_tweets(spark, data_dir), read_table(spark, data_dir, "tone_labels")
    )
    return WordClassifier(spark, resolve_job_folder(spark, output_dir)).train(examples)


def tone_by_party(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tweets per party and hour by predicted tone: praise, attack or neutral."""
    tweets = read_tweets(spark, data_dir)
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return compute_tone_balance(
        tweets, tone_classifier(spark, data_dir, output_dir), dictionary
    )


def implicit_party_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the party for tweets that mention none, training on those that mention exactly one.

    The output schema, saved model and report are as described in :func:`tone_classifier`.
    """
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    examples = build_implicit_entity_examples(read_tweets(spark, data_dir), dictionary)
    return WordClassifier(spark, resolve_job_folder(spark, output_dir)).train(examples)


def conversation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to twelve topics and compute their tweet volume per 5-minute window and party.

    Returns one row per ``topic``, ``window_start`` and ``entity``, with ``n_tweets`` and the
    topic's ``terms``. Entity ``*`` counts all tweets, and topic 0 counts unassigned tweets.
    """
    tweets = read_tweets(spark, data_dir)
    dictionary = load_entity_dictionary(spark, data_dir, PARTIES.name)
    return compute_topic_volumes(
        tweets, fit_topics(tweets, topics=12), dictionary, PARTIES.window_seconds
    )


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten similarly used words or hashtags per tracked name as new keywords or aliases.

    Returns one row per ``profile``, ``name`` and ``rank``: the ``suggestion``, its ``similarity``,
    and the number of additional texts that tracking it would match (``new_texts``).
    """
    entities = read_table(spark, data_dir, "tracked_entities")
    return suggestions.suggest_keywords(
        read_tweets(spark, data_dir),
        entities,
        load_subscriptions(spark, data_dir),
        limit=10,
    )
