"""Hashtags, terms and sentiment in the tweets that mention each entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    desc,
    explode_outer,
    expr,
)

from chirptally.functions.text import (
    normalize_for_tokenizing,
    extract_words_from_normalized,
)
from chirptally.functions.times import HOUR, arrival_window
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import count_hashtags, top_hashtags
from chirptally.plans.joins import join_lookup
from chirptally.plans.ranking import top_per_group
from chirptally.plans.staging import stage


def get_top_entity_hashtags(
    tweets: DataFrame, dictionary: EntityDictionary, limit: int
) -> DataFrame:
    """Return the most frequent hashtags in the tweets that mention each entity."""
    tagged = tweets.select("text").filter("contains(text, '#')")
    return top_hashtags(
        count_hashtags(dictionary.mentions(tagged), "entity"), limit, ["entity"]
    )


def get_top_spike_hashtags(
    tweets: DataFrame,
    spikes: DataFrame,
    dictionary: EntityDictionary,
    seconds: int,
    limit: int,
) -> DataFrame:
    """Return each spike's top hashtags, from the tweets that mention its entity in its window."""
    keys = ["window_start", "entity"]
    spike_windows = stage(spikes.select(*keys, "mentions"))
    tagged = tweets.select(arrival_window(seconds), "text").filter(
        "contains(text, '#')"
    )
    spike_tweets = join_lookup(
        tagged, spike_windows.frame, ["window_start"], spike_windows.size, "semi"
    )
    top = top_hashtags(
        count_hashtags(dictionary.mentions(spike_tweets), *keys), limit, keys
    )
    return spike_windows.frame.join(top, keys)


def find_context_terms(
    tweets: DataFrame, dictionary: EntityDictionary, limit: int
) -> DataFrame:
    """Find the words whose share of an entity's tweets most exceeds their share of all tweets.

    Here a tweet matches an entity only if it contains an alias as a whole word. Words that contain
    an alias are excluded, since they would only reflect how the tweets were selected.
    """
    # Append an empty-string sentinel to every tweet, so that its counts give the tweet totals.
    words = array_append(array_distinct(extract_words_from_normalized("form")), "")
    normalized = tweets.filter("text IS NOT NULL").select(
        normalize_for_tokenizing("text").alias("form")
    )
    with_matches = dictionary.find_and_keep(
        normalized.withColumn("words", words), "form"
    )
    with_word_matches = with_matches.filter(
        "entity IS NULL OR arrays_overlap(words, aliases)"
    )
    occurrences = with_word_matches.select(
        "entity", explode_outer("words").alias("word")
    )
    staged = stage(occurrences.groupBy("entity", "word").count(), tweets=F.max("count"))
    counts = staged.frame
    total_tweets = staged.metrics["tweets"] or 1

    vocabulary = counts.filter("entity IS NULL AND word != ''").drop("entity")
    alias_words = dictionary.find(vocabulary, "word").select("word")
    global_counts = vocabulary.join(alias_words, "word", "anti").withColumnRenamed(
        "count", "all_tweets"
    )
    entity_counts = counts.filter("entity IS NOT NULL").withColumnRenamed(
        "count", "n_tweets"
    )
    entity_totals = entity_counts.filter("word = ''").selectExpr(
        "entity", "n_tweets AS about"
    )
    term_stats = join_lookup(
        entity_counts, entity_totals, ["entity"], dictionary.size
    ).join(global_counts, "word")
    # Rank by the score's exact integer numerator, so that rounding error never breaks a tie.
    numerator = (
        f"n_tweets * {total_tweets}BD - CAST(all_tweets AS DECIMAL(18, 0)) * about"
    )
    top = top_per_group(term_stats, ["entity"], [desc(expr(numerator)), "word"], limit)
    score = f"n_tweets / about - all_tweets / {total_tweets} AS score"
    return top.selectExpr("entity", "word", "n_tweets", "all_tweets", score, "rank")


def compute_tone_balance(
    tweets: DataFrame, tones: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Count tweets by tone per hour and mentioned entity, with ``net_tone`` from -1 to 1.

    ``tones`` has each id's annotated ``label`` and ``predicted`` tone; the label takes precedence.
    Tweets are deduplicated by id and counted in the hour in which their text first arrived.
    """
    posts = tweets.filter("text IS NOT NULL").groupBy("id")
    posts = posts.agg(
        expr("min(received_at) AS received_at"), expr("min(text) AS text")
    )
    mentions_with_tone = dictionary.mentions(posts).join(tones, "id")
    counts = mentions_with_tone.groupBy(
        arrival_window(HOUR, "hour_start"), "entity"
    ).agg(
        expr("count(1) AS n_tweets"),
        *(
            expr(f"count_if(coalesce(label, predicted) = '{tone}') AS {tone}")
            for tone in ("positive", "negative", "neutral")
        ),
    )
    return counts.withColumn("net_tone", expr("(positive - negative) / n_tweets"))
