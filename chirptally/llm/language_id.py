"""Span-level language identification for mixed-language text.

A word's candidate languages are those that use its script. Each candidate is scored by naive Bayes
on the word's character n-grams, and Viterbi decoding with a language-switch penalty produces the
spans. The language that covers the most letters is the prediction for the whole text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, get, lit, xxhash64

from chirptally.llm.arrays import Ragged, mix64
from chirptally.llm.batches import (
    map_blocks,
    to_python_strings,
    to_valid_utf8,
    with_arrow_columns,
)
from chirptally.llm.scripts import SCRIPTS, Words, find_words, to_lowercase
from chirptally.llm.viterbi import viterbi_decode
from chirptally.plans.columns import quoted
from chirptally.plans.ranking import top_per_group

UNDETERMINED = "und"

# A model takes two bytes per language and hashed feature, so at most 64 MB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS

_MAX_NGRAM_LENGTH = 4

# Scores are fixed-point integers with this many units per nat.
_WEIGHT_SCALE = 64

# Smoothing weight for the mean over all languages, so that an unseen feature is never decisive.
_POOLED_SHARE = 0.02

# A language uses a script if that script accounts for more than this fraction of its words.
_SCRIPT_SHARE = 0.02

# Cap on one word's evidence against a language, in nats, so that a name cannot start a new span.
_WORD_EVIDENCE = 4

_SCORE_BATCH_BYTES = 8 << 20

_OUTPUT_SCHEMA = """
    lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model, with ``languages`` in descending order of frequency.

    The arrays are indexed as ``weights[feature, language]`` and ``uses[script, language]``.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    uses: np.ndarray


def fit_language_model(
    examples: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    examples_per_language: int = 10_000,
) -> LanguageModel:
    """Fit a model on at most ``examples_per_language`` distinct, untruncated texts per language.

    The texts with the lowest hashes are sampled, so the sample is deterministic and duplicates
    count once. Rows with a null text or label, or the label ``und``, are ignored. If no rows
    remain, the model has no languages.
    """
    labelled = examples.select(
        to_valid_utf8(text_col).alias("text"),
        col(quoted(lang_col)).cast("string").alias("lang"),
    ).filter(col("text").isNotNull() & (col("lang") != UNDETERMINED))
    hashed = labelled.withColumn("lot", xxhash64("text"))
    sampled_hashes = top_per_group(
        hashed.drop("text").distinct(), ["lang"], ["lot"], examples_per_language
    )
    sample_stats = sampled_hashes.groupBy("lang").agg(
        F.max("lot").alias("last"), count("*").alias("texts")
    )
    # Among languages that reach the sample limit, a lower hash cutoff indicates more texts.
    cutoffs = sample_stats.orderBy(desc("texts"), "last", "lang").take(
        MAX_LANGUAGES + 1
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} different languages"
        )

    counts = np.zeros((_NUM_FEATURES + len(SCRIPTS), len(cutoffs)))
    languages = tuple(row.lang for row in cutoffs)
    if cutoffs:
        lang_index = array_position(lit(list(languages)), col("lang")).cast("int") - 1
        sample = (
            hashed.withColumn("number", lang_index)
            .filter(col("lot") <= get(lit([row.last for row in cutoffs]), "number"))
            .select("number", "text")
            .distinct()
        )
        partial_counts = map_blocks(
            sample, _count_features, "feature INT, number INT, count BIGINT"
        )
        totals = partial_counts.groupBy("feature", "number").sum("count").toArrow()
        features, lang_indices, sums = (column.to_numpy() for column in totals.columns)
        counts[features, lang_indices] = sums
    return _build_model(languages, counts[:_NUM_FEATURES], counts[_NUM_FEATURES:])


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = 8.0,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``spans`` of each language in the text.

    Each language switch costs ``switch_penalty`` nats. The score is the fraction of the text's
    letters in the predicted language's spans, times the probability that those spans are in that
    language. Ties go to the language with more training examples.

    A null text, a text without letters, or a model without languages gives ``und`` with score 0
    and no spans. Words in a script that no language uses count towards no language, so a text of
    only such words gets the most frequent language and score 0. Duplicate rows get the same result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * _WEIGHT_SCALE)

    def identify(texts: pa.Array) -> list:
        return _identify_batch(broadcast_model.value, to_python_strings(texts), penalty)

    block_bytes = _SCORE_BATCH_BYTES // max(len(model.languages), 8)
    return with_arrow_columns(
        documents, [to_valid_utf8(text_col)], identify, _OUTPUT_SCHEMA, block_bytes
    )


def _extract_features(words: Ragged) -> Iterator[Ragged]:
    """Yield hashed features per word: the whole word, then its boundary-padded n-grams by length."""
    lowercased = Ragged(to_lowercase(words.values), words.offsets)
    yield Ragged(_hash_to_bucket(lowercased.hashes()), np.arange(len(words) + 1))
    # Zero marks a word boundary, which may only appear at the start or end of an n-gram.
    letters = np.insert(lowercased.values, lowercased.offsets, 0).astype(np.int64)
    offsets = lowercased.offsets + np.arange(len(words) + 1)
    ngrams = letters[:-1]
    within_word = np.ones(len(letters) - 1, bool)
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        last_letters = np.roll(letters, 1 - length)[:-1]
        ngrams = ngrams * 0x110001 + last_letters + 1
        yield Ragged(_hash_to_bucket(ngrams), offsets).keep(within_word)
        within_word = within_word & (last_letters != 0)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> (64 - _FEATURE_BITS)).view(np.int64)


def _count_features(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield a task's partial counts per language: feature counts, then word counts per script."""
    counts: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_FEATURES + len(SCRIPTS))
    )
    for batch in blocks:
        lang_indices = batch["number"].to_numpy()
        for lang_index in np.unique(lang_indices):
            words = find_words(
                to_python_strings(batch["text"].filter(lang_indices == lang_index))
            )
            distinct_words, inverse = words.letters.distinct()
            word_counts = np.bincount(inverse)
            for features in _extract_features(distinct_words):
                weights = np.repeat(word_counts, features.lengths)
                counts[lang_index][:_NUM_FEATURES] += np.bincount(
                    features.values, weights, _NUM_FEATURES
                )
            counts[lang_index][_NUM_FEATURES:] += np.bincount(
                words.scripts, minlength=len(SCRIPTS)
            )
    for lang_index, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        yield [
            nonzero,
            np.full(len(nonzero), lang_index),
            lang_counts[nonzero].astype(np.int64),
        ]


def _build_model(
    languages: tuple[str, ...], feature_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageModel:
    probs = feature_counts / np.maximum(feature_counts.sum(axis=0), 1)
    pooled = probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
    ratios = np.divide(probs, pooled, out=np.ones_like(probs), where=pooled > 0)
    log_ratios = np.log((1 - _POOLED_SHARE) * ratios + _POOLED_SHARE)
    # A word's features overlap, so scale down to avoid counting each letter multiple times.
    weights = np.rint(log_ratios * _WEIGHT_SCALE / _MAX_NGRAM_LENGTH).astype(np.int16)
    return LanguageModel(
        languages, weights, script_counts > _SCRIPT_SHARE * script_counts.sum(axis=0)
    )


def _score_words(model: LanguageModel, words: Words, penalty: int) -> np.ndarray:
    """Return a word-by-language score matrix, normalized so the most likely language scores 0."""
    distinct_words, inverse = words.letters.distinct()
    scripts = np.zeros(len(distinct_words), np.intp)
    scripts[inverse] = words.scripts
    uses_script = model.uses[scripts]
    scores = sum(
        Ragged(model.weights.take(features.values, axis=0), features.offsets).sums()
        for features in _extract_features(distinct_words)
    )
    max_scores = scores.max(
        axis=1, keepdims=True, where=uses_script, initial=scores.min(initial=0)
    )
    clipped = np.maximum(scores - max_scores, -_WORD_EVIDENCE * _WEIGHT_SCALE)
    # Costs more than switching away and back, so no path picks a language with the wrong script.
    mismatch_score = -(2 * penalty + _WORD_EVIDENCE * _WEIGHT_SCALE + 1)
    return (
        np.where(uses_script, clipped, mismatch_score)
        .astype(np.int32)
        .take(inverse, axis=0)
    )


def _identify_batch(model: LanguageModel, texts: list[str], penalty: int) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    words = find_words([text if any(map(str.isalpha, text)) else "" for text in texts])
    scores = _score_words(model, words, penalty)
    penalties = np.full(len(scores) + 1, penalty, np.int32)
    penalties[words.by_text] = 0
    labels = viterbi_decode(scores, penalties[:-1])

    spans, spans_by_text = Ragged(labels, words.by_text).cut(
        labels != np.roll(labels, 1)
    )
    span_labels = Ragged(labels[spans.starts], spans_by_text)
    text_indices = span_labels.owners()
    lengths = words.letters.lengths
    supported_letters = Ragged(
        lengths * model.uses.any(axis=1)[words.scripts], spans.offsets
    ).sums()
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(letter_counts, (text_indices, span_labels.values), supported_letters)
    predictions = letter_counts.argmax(axis=1)
    total_letters = Ragged(lengths, words.by_text).sums()

    is_predicted = (span_labels.values == predictions[text_indices])[:, None]
    logits = (
        Ragged(
            Ragged(scores, spans.offsets).sums() * is_predicted, spans_by_text
        ).sums()
        / _WEIGHT_SCALE
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(texts)), predictions] / odds.sum(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    starts = words.starts[spans.starts]
    ends = (words.starts + lengths)[spans.offsets[1:] - 1]
    span_structs = pa.StructArray.from_arrays(
        [starts, ends, lang_names.take(span_labels.values)], ["start", "end", "lang"]
    )
    return [
        lang_names.take(np.where(total_letters > 0, predictions, len(model.languages))),
        confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        pa.LargeListArray.from_arrays(spans_by_text, span_structs),
    ]
