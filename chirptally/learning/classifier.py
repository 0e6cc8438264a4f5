"""A bag-of-words classifier that is trained once, saved, and reused to score new tweets."""

import logging
import sys

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit

from chirptally.learning.scoring import predict_class
from chirptally.plans.staging import cached, stage, staging_scope
from chirptally.sources.folders import OwnFolder
from chirptally.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# One in this many labelled tweets is held out as the test set for measuring accuracy.
TEST_EVERY = 5

# Size of the hashed feature space. Hashing retains every word regardless of vocabulary size.
_NUM_FEATURES = 1 << 18

_REPORT_SCHEMA = """
    model STRING, labels ARRAY<STRING>, train_rows BIGINT, test_rows BIGINT,
    accuracy DOUBLE, baseline DOUBLE
"""


class WordClassifier:
    """Multinomial naive Bayes on binary word features, persisted under ``folder``.

    Training takes two passes regardless of data size and works well on small sets of short texts.
    The ``report`` table lists each model with its test ``accuracy`` and ``baseline``, the
    accuracy of always predicting the most frequent test label.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.report = StoredTable(spark, f"{folder}/report", _REPORT_SCHEMA)

    def train(self, examples: DataFrame) -> DataFrame:
        """Train on ``(id, words, label)`` rows and return each with ``split`` and ``predicted``.

        Rows with a null label are only scored. With no training rows, nothing is saved and all
        predictions are null. Only labelled rows are staged; the result re-reads ``examples``.
        """
        split_expr = f"""CASE
            WHEN label IS NULL THEN 'unlabelled' WHEN id % {TEST_EVERY} = 0 THEN 'test' ELSE 'train'
        END AS split"""
        rows = examples.selectExpr("id", split_expr, "label", "words")
        staged = stage(
            rows.filter("label IS NOT NULL"),
            labels=expr("sort_array(collect_set(IF(split = 'train', label, NULL)))"),
            train_rows=expr("count_if(split = 'train')"),
        )
        labels = list(staged.metrics["labels"])
        if not labels:
            return rows.selectExpr("id", "split", "label", "string(NULL) AS predicted")

        # Deduplicate so that a copy-pasted text cannot dominate its label's word distribution.
        deduplicated = (
            staged.frame.filter("split = 'train'").select("words", "label").distinct()
        )
        training = _with_terms(deduplicated).select(
            "terms", _get_label_index(labels).alias("class")
        )
        with staging_scope():
            model = _fit(training, len(labels))
        model_folder = OwnFolder(self._spark, self._folder, "model")
        model.save(model_folder.path)
        predicted = _predict_label(self._spark, model, labels)
        test_predictions = staged.frame.filter("split = 'test'").select(
            "label", predicted
        )
        self._write_report(
            model_folder.name, labels, staged.metrics["train_rows"], test_predictions
        )
        return rows.select("id", "split", "label", predicted)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted`` to batch or streaming rows with ``words``, using the saved model."""
        latest_report = self.newest_report()
        if latest_report is None:
            raise ValueError(f"no model has been trained in {self._folder}")
        model = PipelineModel.load(f"{self._folder}/{latest_report.model}")
        return rows.select(
            "*", _predict_label(self._spark, model, latest_report.labels)
        )

    def newest_report(self) -> Row | None:
        """Return the latest ``report`` row, or ``None`` if no model has been trained."""
        return self.report.read_load(self.report.next_load() - 1).first()

    def _write_report(
        self,
        model_name: str,
        labels: list[str],
        train_rows: int,
        test_predictions: DataFrame,
    ) -> None:
        by_label = test_predictions.groupBy("label").agg(
            expr("count(1) AS examples"), expr("count_if(predicted = label) AS correct")
        )
        self.report.add(
            by_label.select(
                lit(model_name).alias("model"),
                lit(labels).alias("labels"),
                lit(train_rows).alias("train_rows"),
                expr("coalesce(sum(examples), 0) AS test_rows"),
                expr("sum(correct) / sum(examples) AS accuracy"),
                expr("max(examples) / sum(examples) AS baseline"),
            ),
            self.report.next_load(),
        )
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "trained in %s: %s", self._folder, self.newest_report().asDict()
            )


def _fit(training: DataFrame, num_classes: int) -> PipelineModel:
    """Fit naive Bayes on ``(terms, class)`` rows, with Laplace smoothing of observed features.

    Unobserved features are masked to zero. Selecting columns instead would scan the whole
    vocabulary for every row; masking keeps the cost of a row proportional to its word count.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="hashed", binary=True, numFeatures=_NUM_FEATURES
    )
    examples = stage(
        hashing_tf.transform(training).selectExpr("hashed AS features", "class")
    ).frame
    with cached(
        examples.select(Summarizer.max(col("features")).alias("features"))
    ) as observed:
        mask = ElementwiseProduct(
            scalingVec=observed.first().features,
            inputCol="hashed",
            outputCol="features",
        )
        # Unobserved features would absorb the smoothing mass, which favours the majority class.
        # Instead, add one pseudo-example per class; the estimator's smoothing only avoids log(0).
        pseudo_examples = observed.withColumn(
            "class", expr(f"explode(sequence(0, {num_classes - 1}))")
        )
        naive_bayes = NaiveBayes(labelCol="class", smoothing=sys.float_info.min)
        return PipelineModel(
            [hashing_tf, mask, naive_bayes.fit(examples.union(pseudo_examples))]
        )


def _with_terms(rows: DataFrame) -> DataFrame:
    """Add ``terms``: the words plus an empty term, so that the vocabulary is never empty."""
    return rows.withColumn("terms", expr("array_append(coalesce(words, array()), '')"))


def _get_label_index(labels: list[str]) -> Column:
    return array_position(lit(labels), col("label")) - 1


def _predict_label(
    spark: SparkSession, model: PipelineModel, labels: list[str]
) -> Column:
    return get(lit(labels), predict_class(spark, model, "words")).alias("predicted")
