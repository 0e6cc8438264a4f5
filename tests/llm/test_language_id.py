"""Tests for language identification on synthetic languages and for Viterbi decoding."""

import numpy as np
import pytest

from chirptally.llm.language_id import fit_language_model, identify_languages
from chirptally.llm.viterbi import viterbi_decode
from tests.llm.corpora import (
    SYLLABLES,
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

EXAMPLES = [
    (doc_id, generate_text(doc_id, 60, language), language)
    for doc_id, language in enumerate(["north", *SYLLABLES] * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents(spark, EXAMPLES))


def _identify(spark, model, *texts, **options):
    return identify_languages(
        make_documents(spark, [*enumerate(texts)]), model, **options
    ).collect()


def _reference_viterbi(scores, penalties):
    totals = np.zeros(scores.shape[1], int)
    backpointers = []
    for emissions, penalty in zip(scores, penalties):
        keeps_label = totals > totals.max() - penalty
        backpointers.append(
            np.where(keeps_label, np.arange(len(totals)), totals.argmax())
        )
        totals = np.maximum(totals, totals.max() - penalty) + emissions
    label, path = totals.argmax(), []
    for previous_labels in reversed(backpointers):
        path.append(label)
        label = previous_labels[label]
    return path[::-1]


@pytest.mark.parametrize("items", [0, 1, 128, 129, 3000])
@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_chunked_viterbi_matches_sequential_reference(items, penalty):
    rng = np.random.default_rng(items)
    scores = rng.integers(-3, 1, (items, 3), np.int32)
    penalties = np.where(rng.random(items) < 0.001, 0, penalty).astype(np.int32)
    assert viterbi_decode(scores, penalties).tolist() == _reference_viterbi(
        scores, penalties
    )


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        generate_text(100, 10),
        generate_text(101, 60, "south").upper(),
        generate_text(102, 12),
    ]
    [row] = _identify(spark, model, "😀 " + ". 42 ".join(parts) + "!")
    assert [span.lang for span in row.spans] == ["north", "south", "north"]
    assert [row.text[span.start : span.end] for span in row.spans] == parts
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert (row.lang_pred, row.score) == (
        "south",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_single_word_starts_span_only_on_script_change_or_zero_penalty(spark, model):
    same_script, mixed_script = (
        f"{generate_text(1, 9)} {word} {generate_text(2, 9)}"
        for word in ("lamioña", "дами")
    )
    assert [
        len(row.spans) for row in _identify(spark, model, same_script, mixed_script)
    ] == [1, 3]
    assert len(_identify(spark, model, same_script, switch_penalty=0)[0].spans) == 3


def test_text_without_letters_or_in_unknown_script_scores_zero(spark, model):
    rows = _identify(spark, model, "12 + 3", "\u0301", "λόγος 語")
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("und", 0),
        ("und", 0),
        ("north", 0),
    ]


def test_training_sample_is_bounded_and_ignores_duplicates_and_partitioning(
    spark, model
):
    duplicated_df = make_documents(spark, EXAMPLES + EXAMPLES[:8] * 20).repartition(5)
    fitted = [
        fit_language_model(df, examples_per_language=3)
        for df in (duplicated_df, make_documents(spark, EXAMPLES))
    ]
    assert fitted[0].languages == fitted[1].languages
    assert np.array_equal(fitted[0].weights, fitted[1].weights)
    assert np.count_nonzero(fitted[0].weights) < np.count_nonzero(model.weights)


def test_handles_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    result_df = identify_languages(edge_case_df, fit_language_model(edge_case_df))
    expected = [
        *["north"] * 3,
        "south",
        "south",
        "north",
        "und",
        "und",
        "und",
        "north",
        "und",
    ]
    assert [
        row.lang_pred for row in result_df.select("lang_pred").collect()
    ] == expected
    assert_preserves_other_columns(result_df, "lang_pred", "score", "spans")


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(
        make_documents(spark, [(1, "kra vin", None), (2, "ulf", "und")])
    )
    [row] = _identify(spark, model, "kra vin")
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
