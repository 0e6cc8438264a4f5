"""Model tests using brute-force references, held-out labels and synthetic texts of known structure."""

import random
import time
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VarianceThresholdSelectorModel

from chirptally.functions.text import extract_content_terms, extract_words
from chirptally.learning.classifier import WordClassifier
from chirptally.learning.examples import build_implicit_entity_examples
from chirptally.learning.topics import ALL_ENTITIES, NO_TOPIC, TopicModel, fit_topics
from chirptally.queries import models, series
from chirptally.queries.inputs import load_entity_dictionary, read_tweets
from chirptally.queries.sql_parts import mentions_sql, window_start_sql
from tests.builders import ALIASES, KEYWORDS, ORIGIN, append_rows, tweet, write_tables
from tests.compare import assert_results_equal, collect_sorted_rows, run_reference_sql

_SPLIT_SQL = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END"

TONE_LABELS_SQL = f"""
SELECT id, {_SPLIT_SQL} AS split, label
FROM (SELECT DISTINCT id FROM tweets WHERE text IS NOT NULL)
LEFT JOIN (
    SELECT tweet_id AS id, tone AS label FROM (SELECT DISTINCT * FROM tone_labels)
    WHERE tone IS NOT NULL GROUP BY tweet_id, tone
    QUALIFY count(*) OVER (PARTITION BY tweet_id ORDER BY count(*) DESC) = 1
) USING (id)
"""

PARTY_LABELS_SQL = f"""
WITH originals AS (
    SELECT id, min(text) AS text FROM tweets GROUP BY id HAVING NOT starts_with(min(text), 'RT @')
)
SELECT id, {_SPLIT_SQL} AS split, label
FROM (
    SELECT id, min(entity) AS label
    FROM originals LEFT JOIN {mentions_sql("originals", "parties")} USING (id)
    GROUP BY id HAVING count(*) = 1
)
"""


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_forecasts_match_numpy_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    zero_filled = (
        run_reference_sql(series.ZERO_FILL_SQL, data_dir)
        .to_pandas()
        .sort_values("cycle")
    )
    for entity, windows in zero_filled.groupby("entity"):
        lagged = np.lib.stride_tricks.sliding_window_view(
            windows.mentions.to_numpy(float), 6
        )
        features = np.column_stack([np.ones(len(lagged)), lagged[:, :5]])
        targets = lagged[:, 5]
        ridge_matrix = np.vstack([features[:-240], np.eye(6)[1:]])
        coefficients = np.linalg.lstsq(
            ridge_matrix, np.append(targets[:-240], np.zeros(5))
        )[0]
        held_out = zip(
            windows.window_start[-240:], targets[-240:], features[-240:], strict=True
        )
        expected += [
            (entity, start, actual, row @ coefficients)
            for start, actual, row in held_out
        ]
    forecasts = collect_sorted_rows(series.mention_forecast(spark, data_dir))
    assert [row[:3] for row in forecasts] == [row[:3] for row in expected]
    assert [row[3] for row in forecasts] == pytest.approx(
        [row[3] for row in expected], abs=1e-9
    )


@pytest.mark.parametrize(("windows", "rows_per_entity"), [(245, 0), (246, 240)])
def test_forecasts_require_at_least_one_training_window(
    spark, tmp_path, windows, rows_per_entity
):
    tweets = [tweet(1, 0, "Almar"), tweet(2, (windows - 1) * 15, None)]
    forecasts_df = series.mention_forecast(spark, write_tables(tmp_path, tweets=tweets))
    assert forecasts_df.count() == rows_per_entity * len(ALIASES["candidates"])


@pytest.mark.parametrize(
    ("query", "margin"),
    [(models.tone_classifier, 0.25), (models.implicit_party_classifier, 0.35)],
)
def test_classifiers_beat_majority_class_baseline(
    spark, sample_dir, tmp_path, query, margin
):
    rows = collect_sorted_rows(query(spark, sample_dir, str(tmp_path)))
    test_rows = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    accuracy = sum(label == predicted for label, predicted in test_rows) / len(
        test_rows
    )
    baseline = max(Counter(label for label, _ in test_rows).values()) / len(test_rows)
    assert accuracy >= baseline + margin
    report = WordClassifier(spark, str(tmp_path)).newest_report()
    assert (report.accuracy, report.baseline) == pytest.approx((accuracy, baseline))


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (models.tone_classifier, TONE_LABELS_SQL),
        (models.implicit_party_classifier, PARTY_LABELS_SQL),
    ],
    ids=["tone", "party"],
)
def test_labels_and_splits_match_reference_sql_on_edge_cases(
    spark, awkward_dir, query, labels
):
    result = query(spark, awkward_dir).toArrow()
    assert_results_equal(
        result.drop_columns("predicted"), run_reference_sql(labels, awkward_dir)
    )
    train_labels = {
        label for _, split, label, _ in collect_sorted_rows(result) if split == "train"
    }
    assert set(result["predicted"].to_pylist()) <= train_labels


def test_party_model_features_exclude_aliases(spark, awkward_dir):
    dictionary = load_entity_dictionary(spark, awkward_dir, "parties")
    examples = collect_sorted_rows(
        build_implicit_entity_examples(read_tweets(spark, awkward_dir), dictionary)
    )
    corpus = " ".join(
        word for _, example_words, _ in examples for word in example_words
    )
    assert corpus and not any(
        alias in corpus for aliases in ALIASES["parties"] for alias in aliases
    )


def test_saved_model_scores_new_tweets_and_ignores_test_labels(spark, tmp_path):
    labelled = [
        (1, "Bravo", "positive"),
        (2, "fatal", "negative"),
        (5, "bravo bravo", "neutral"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        tweets=[tweet(tweet_id, 0, text) for tweet_id, text, _ in labelled],
        tone_labels=[
            {"tweet_id": tweet_id, "rater_id": 1, "tone": tone}
            for tweet_id, _, tone in labelled
        ],
    )
    classifier = WordClassifier(spark, str(tmp_path / "model"))
    new_tweets_df = spark.createDataFrame([("¡bravo!",), ("qué FATAL",)], "text STRING")
    new_tweets_df = new_tweets_df.withColumn("words", extract_words("text"))
    with pytest.raises(ValueError, match="no model"):
        classifier.score(new_tweets_df)
    models.tone_classifier(spark, data_dir, str(tmp_path / "model"))
    predictions = dict(
        collect_sorted_rows(classifier.score(new_tweets_df).drop("words"))
    )
    assert predictions == {"¡bravo!": "positive", "qué FATAL": "negative"}


def test_tone_classifier_supports_non_latin_scripts(spark, tmp_path):
    texts = ["ОТЛИЧНО 好", "ужасно 坏", "это отлично", "это Ужасно", "很好啊", "很坏啊"]
    tones = ["positive", "negative"]
    ratings = [
        {"tweet_id": n, "rater_id": 1, "tone": tone} for n, tone in enumerate(tones, 1)
    ]
    tweets = [tweet(tweet_id, 0, text) for tweet_id, text in enumerate(texts, 1)]
    data_dir = write_tables(tmp_path, tweets=tweets, tone_labels=ratings)
    assert [
        row[3] for row in collect_sorted_rows(models.tone_classifier(spark, data_dir))
    ] == tones * 3


def test_duplicate_training_texts_do_not_skew_predictions(spark, tmp_path):
    labelled = [(["bravo", "hoy"], "positive"), (["fatal", "hoy"], "negative")]
    duplicates = [(["vota", "ya", "por", "el", "faro"], "positive")] * 500
    rows = [(1, *example) for example in labelled + duplicates] + [
        (2, ["bravo", "hoy"], None)
    ]
    examples_df = spark.createDataFrame(
        rows, "id BIGINT, words ARRAY<STRING>, label STRING"
    )
    result_df = WordClassifier(spark, str(tmp_path)).train(examples_df)
    assert collect_sorted_rows(result_df.where("id = 2")) == [
        (2, "unlabelled", None, "positive")
    ]


def test_scoring_time_does_not_grow_with_vocabulary_size(spark, tmp_path):
    def make_examples(num_rows, vocab_size):
        words_expr = f"transform(sequence(0, 49), n -> string((id * 50 + n) % {vocab_size})) AS words"
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "id", words_expr, "string(id % 2) AS label"
        )

    def measure_scoring_time(vocab_size):
        classifier = WordClassifier(spark, str(tmp_path / str(vocab_size)))
        classifier.train(make_examples(5_000, vocab_size))
        scored_df = classifier.score(make_examples(40_000, vocab_size))
        start = time.perf_counter()
        assert scored_df.selectExpr("count(predicted)").first()[0] == 40_000
        return time.perf_counter() - start

    small_vocab_seconds = measure_scoring_time(100)
    large_vocab_seconds = measure_scoring_time(250_000)
    assert large_vocab_seconds < 3 * small_vocab_seconds + 3


def test_tone_model_ignores_unseen_words_without_variance_selector(spark, tmp_path):
    labelled = {
        1: ("bravo hoy", "positive"),
        2: ("bravo", "positive"),
        3: ("fatal", "negative"),
    }
    data_dir = write_tables(
        tmp_path / "data",
        tweets=[tweet(tweet_id, 0, text) for tweet_id, (text, _) in labelled.items()],
        tone_labels=[
            {"tweet_id": tweet_id, "rater_id": 1, "tone": example[1]}
            for tweet_id, example in labelled.items()
        ],
    )
    model_dir = str(tmp_path / "model")
    models.tone_classifier(spark, data_dir, model_dir)
    model = PipelineModel.load(
        f"{model_dir}/{WordClassifier(spark, model_dir).newest_report().model}"
    )
    input_df = spark.sql(
        "VALUES (array('fatal', '')), (array('fatal', 'nuevo', '')) AS later(terms)"
    )
    # Laplace (add-one) smoothing over four terms, including the empty term present in every text.
    joint_probs = np.array([2 / 5 * 2 / 6 * 2 / 6, 3 / 5 * 1 / 9 * 3 / 9])
    probabilities = [
        row.probability.toArray() for row in model.transform(input_df).collect()
    ]
    assert (
        probabilities == [pytest.approx(joint_probs / joint_probs.sum(), abs=1e-12)] * 2
    )
    assert not any(
        isinstance(stage, VarianceThresholdSelectorModel) for stage in model.stages
    )


def test_tone_by_party_deduplicates_tweets_and_prefers_ratings_to_predictions(
    spark, tmp_path
):
    texts = {
        1: "bravo",
        2: "fatal",
        3: "bravo Faro",
        4: "fatal Olmo Faro",
        5: "bravo Olmo",
    }
    tweets = [tweet(tweet_id, 0, text) for tweet_id, text in texts.items()]
    tweets += [tweet(3, 3600, texts[3]), tweet(4, -3600, None)]
    tones = {1: "positive", 2: "negative", 5: "neutral"}
    ratings = [
        {"tweet_id": tweet_id, "rater_id": 1, "tone": tone}
        for tweet_id, tone in tones.items()
    ]
    data_dir = write_tables(tmp_path, tweets=tweets, tone_labels=ratings)
    assert collect_sorted_rows(models.tone_by_party(spark, data_dir)) == [
        (ORIGIN, "faro", 2, 1, 1, 0, 0.0),
        (ORIGIN, "olmo", 2, 0, 1, 1, -0.5),
    ]


def _random_topic_text(rng, theme):
    topic_terms = rng.sample([f"{theme}{letter}" for letter in "abcdefghij"], 4)
    return " ".join(
        topic_terms + rng.sample([f"relleno{letter}" for letter in "abcdefghij"], 3)
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    themes = ["agua", "tren", "luz"]
    texts = [(theme, _random_topic_text(rng, theme)) for theme in themes * 150]
    tweets_df = spark.createDataFrame(
        [*texts, ("", "🔥"), ("", None)], "theme STRING, text STRING"
    )
    model = fit_topics(tweets_df, topics=3)
    topics = dict(
        pairs := collect_sorted_rows(
            model.assign(tweets_df).select("theme", "topic").distinct()
        )
    )
    assert (
        len(pairs) == 4
        and topics.pop("") == NO_TOPIC
        and set(topics.values()) == {1, 2, 3}
    )
    for theme, topic in topics.items():
        assert all(
            term.startswith(theme) for term in model.describe(5)[topic - 1].split()
        )


def test_detects_dominant_topics_across_scripts(spark, tmp_path):
    rng = random.Random(2)
    sizes = {"agua": 200, "tren": 150, "свет": 100}
    texts = [
        _random_topic_text(rng, theme)
        for theme, size in sizes.items()
        for _ in range(size)
    ]
    data_dir = write_tables(tmp_path, tweets=[tweet(1, 0, text) for text in texts])
    rows = collect_sorted_rows(
        models.conversation_topics(spark, data_dir).drop("window_start", "entity")
    )
    summaries = [
        (topic, {term[:4] for term in terms.split()}, n) for topic, terms, n in rows
    ]
    assert summaries == [(1, {"agua"}, 200), (2, {"tren"}, 150), (3, {"свет"}, 100)]


def test_topic_iteration_does_not_shuffle_texts_or_uninformative_terms(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_refitted = TopicModel.refitted
    received_terms = set()
    plans = []

    def spy_refitted(model, blocks):
        terms_df = model._meet(
            blocks, lambda _, rows: rows.select(["term"]), "term STRING"
        )
        received_terms.update(row.term for row in terms_df.collect())
        with redirect_stdout(StringIO()) as plan:
            terms_df.explain()
        plans.append(plan.getvalue())
        return original_refitted(model, blocks)

    monkeypatch.setattr(TopicModel, "refitted", spy_refitted)
    themes = enumerate(["agua", "tren"] * 100)
    texts = [(f"{_random_topic_text(rng, theme)} solo{i}",) for i, theme in themes]
    fit_topics(spark.createDataFrame(texts, "text STRING"), topics=2)
    assert {term[:4] for term in received_terms} == {"", "agua", "tren", "rell"}
    for plan in plans:
        plan_above_scan, cache_scan, _ = plan.partition("InMemoryTableScan")
        assert cache_scan and "Exchange" not in plan_above_scan


def test_topics_are_independent_of_block_partitioning(spark, monkeypatch):
    rng = random.Random(2)
    texts = [
        (_random_topic_text(rng, theme),) for theme in ["agua", "agua", "tren"] * 100
    ]
    tweets_df = spark.createDataFrame(texts, "text STRING")
    baseline_model = fit_topics(tweets_df, topics=2)
    expected = collect_sorted_rows(baseline_model.assign(tweets_df))
    monkeypatch.setattr("chirptally.learning.topics._BLOCK_BYTES", 1000)
    small_block_model = fit_topics(tweets_df, topics=2)
    assert small_block_model.sizes == pytest.approx(baseline_model.sizes)
    assert collect_sorted_rows(small_block_model.assign(tweets_df)) == expected


def test_topic_volumes_account_for_every_tweet(spark, awkward_dir):
    volumes = models.conversation_topics(spark, awkward_dir).groupBy(
        "window_start", "entity"
    )
    reference_sql = f"""
    SELECT {window_start_sql(300)}, entity, count(*)
    FROM (SELECT received_at, entity FROM {mentions_sql("tweets", "parties")}
          UNION ALL SELECT received_at, '{ALL_ENTITIES}' FROM tweets WHERE text IS NOT NULL)
    GROUP BY ALL
    """
    assert collect_sorted_rows(volumes.sum("n_tweets")) == collect_sorted_rows(
        run_reference_sql(reference_sql, awkward_dir)
    )


def test_suggests_nickname_that_never_cooccurs_with_name(spark, tmp_path):
    rng = random.Random(4)
    theme_by_name = {
        "Almar": "agua",
        "capitana": "agua",
        "Brenes": "tren",
        "#BrenesYa": "tren",
    }
    texts = {
        f"{name} {_random_topic_text(rng, theme_by_name[name])}"
        for name in [*theme_by_name] * 100
    }
    texts |= {_random_topic_text(rng, "luz") for _ in range(400)}
    tweets = [
        tweet(tweet_id, 0, text) for tweet_id, text in enumerate([*texts, *texts, None])
    ]
    data_dir = write_tables(tmp_path, tweets=tweets)
    extra_keywords = [
        {"keyword": f"clave{i}", "profile": "candidates"} for i in range(5000)
    ]
    append_rows(data_dir, "track_keywords", extra_keywords)
    suggestions_df = models.suggest_keywords(spark, data_dir)
    top_ranked_df = suggestions_df.where("profile = 'candidates' AND rank = 1")
    assert collect_sorted_rows(
        top_ranked_df.select("entity", "suggestion", "kind", "new_texts", "new_alias")
    ) == [
        ("almar", "capitana", "word", pytest.approx(100, abs=2), True),
        ("brenes", "#brenesya", "hashtag", pytest.approx(100, abs=2), False),
    ]


def test_suggestion_text_counts_match_python_reference(spark, awkward_dir):
    terms_df = read_tweets(spark, awkward_dir).select(
        extract_content_terms("text").alias("terms")
    )
    term_sets = {frozenset(row.terms or ()) for row in terms_df.collect()}
    word_sets = [{term.lstrip("#") for term in terms} for terms in term_sets]
    suggestions = models.suggest_keywords(spark, awkward_dir).collect()
    assert (
        len({(row.profile, row.name, row.rank) for row in suggestions})
        == len(suggestions)
        > 0
    )
    for row in suggestions:
        tracked, word = set(
            map(str.lower, KEYWORDS[row.profile])
        ), row.suggestion.lstrip("#")
        assert row.name in tracked and word not in tracked and 0 < row.similarity <= 1
        assert row.texts == sum(row.suggestion in terms for terms in term_sets)
        assert row.new_texts == sum(
            word in words and not words & tracked for words in word_sets
        )
