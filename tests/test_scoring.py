"""Test vectorized tokenization and scoring against Spark's row-wise versions on synthetic text."""

import random

import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import lit, lower, regexp_extract_all

from chirptally.functions.text import normalize_for_tokenizing, extract_unicode_words
from chirptally.learning.classifier import WordClassifier
from chirptally.learning.scoring import hash_terms
from chirptally.queries import models
from tests.builders import tweet, write_tables
from tests.compare import collect_sorted_rows

EXAMPLES_SCHEMA = "id BIGINT, words ARRAY<STRING>, label STRING"

UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
UNICODE_WORD_PATTERN = (
    rf"(?:\w++|[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]])++|[{UNSPACED_SCRIPTS}]"
)

# Alphabet for generating random, deliberately garbled test strings.
CHARACTERS = "aZ9_ .'#\n\r\t\0\xa0ÉñİßẞøΣΑσДя…’好ひカーกั́ः٣½🔥𠀀𐐀"


def random_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(CHARACTERS, k=rng.randrange(20))) for _ in range(count)]


def test_extract_unicode_words_matches_reference_regex(spark):
    texts = [None, "", *random_texts(3_000), None, "ΟΔΟΣ…Α", "x" * 50_000]
    df = spark.createDataFrame([(text,) for text in texts], "text STRING").coalesce(1)
    regex_words = regexp_extract_all(
        lower(normalize_for_tokenizing("text")), lit(UNICODE_WORD_PATTERN), 0
    )
    actual, expected = zip(
        *df.select(extract_unicode_words("text"), regex_words).collect(), strict=True
    )
    assert actual == expected


@pytest.mark.parametrize("terms", [[], [""], [None, "x" * 1_001, *random_texts(200)]])
def test_hash_terms_matches_hashing_tf_indices(spark, terms):
    hashing_tf = HashingTF()
    sliced = pa.array(["before", *terms]).slice(1)
    actual = hash_terms(sliced, hashing_tf.getNumFeatures())
    assert actual.tolist() == [hashing_tf.indexOf(term) for term in terms]


def test_batch_and_streaming_predictions_match_saved_model(spark, tmp_path):
    rng = random.Random(2)
    terms = [None, *random_texts(300)]
    labelled = [(n, rng.choices(terms[:200], k=5), "abc"[n % 3]) for n in range(150)]
    unlabelled = [(n, rng.choices(terms, k=n % 7) * 2, None) for n in range(150, 2_000)]
    examples = spark.createDataFrame(
        [*labelled, (-1, None, None), *unlabelled], EXAMPLES_SCHEMA
    )
    classifier = WordClassifier(spark, str(tmp_path))
    result = classifier.train(examples)

    report = classifier.newest_report()
    model = PipelineModel.load(str(tmp_path / report.model))
    with_terms = examples.selectExpr(
        "id", "array_append(coalesce(words, array()), '') AS terms"
    )
    predictions = collect_sorted_rows(
        model.transform(with_terms).selectExpr("id", "int(prediction)")
    )
    expected = {
        row_id: report.labels[label_index] for row_id, label_index in predictions
    }
    assert dict(collect_sorted_rows(result.select("id", "predicted"))) == expected

    examples.write.parquet(str(tmp_path / "later"))
    stream_df = spark.readStream.schema(EXAMPLES_SCHEMA).parquet(
        str(tmp_path / "later")
    )
    writer = classifier.score(stream_df).select("id", "predicted").writeStream
    output_dir = str(tmp_path / "scored")
    checkpoint_dir = str(tmp_path / "progress")
    writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert dict(collect_sorted_rows(spark.read.parquet(output_dir))) == expected


def test_training_does_not_evaluate_words_of_unlabelled_rows(spark, tmp_path):
    examples = spark.range(100).selectExpr(
        "id",
        "IF(id < 10, array(string(id % 2)), raise_error('not needed')) AS words",
        "IF(id < 10, string(id % 2), NULL) AS label",
    )
    classifier = WordClassifier(spark, str(tmp_path))
    classifier.train(examples)
    report = classifier.newest_report()
    assert (report.train_rows, report.test_rows, report.accuracy) == (8, 2, 1.0)


def test_tone_classifier_scores_with_single_arrow_udf(spark, tmp_path, capsys):
    tweets = [
        tweet(tweet_id, 0, text)
        for tweet_id, text in enumerate(["sí", "no", "¡SÍ!"], 1)
    ]
    tones = {1: "positive", 2: "negative"}
    ratings = [
        {"tweet_id": tweet_id, "rater_id": 1, "tone": tone}
        for tweet_id, tone in tones.items()
    ]
    data_dir = write_tables(tmp_path, tweets=tweets, tone_labels=ratings)
    result = models.tone_classifier(spark, data_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
    assert [row[3] for row in collect_sorted_rows(result)] == [
        "positive",
        "negative",
        "positive",
    ]
