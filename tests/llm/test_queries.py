"""Tests for the built-in reports and the corpus pipeline on sample, edge-case and empty tables."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chirptally.llm import queries
from chirptally.llm.__main__ import main
from chirptally.llm.inputs import SCHEMAS
from chirptally.plans.staging import stage
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, write_corpus


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.embedding_neighbours, queries.EMBEDDING_NEIGHBOURS_SQL),
        (queries.page_verdicts, queries.PAGE_VERDICTS_SQL),
    ],
    ids=["neighbours", "verdicts"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert_results_equal(report(spark, sample_dir), expected)


def test_cli_writes_report(spark, sample_dir, tmp_path):
    main(
        ["page_verdicts", "--data", sample_dir, "--output", str(tmp_path / "out")],
        spark,
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out")),
        queries.page_verdicts(spark, sample_dir),
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = collect_sorted_rows(pq.read_table(f"{sample_dir}/documents.parquet"))
    held_out = {
        row[0]: row[2] for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2
    }
    baseline = queries.document_languages(spark, sample_dir).toArrow()
    predicted = {row[0]: row[2] for row in collect_sorted_rows(baseline) if row[1]}
    assert predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) >= 0.97 * len(held_out)
    relabelled = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang, *_ in rows
    ]
    data_dir = write_corpus(tmp_path, documents=relabelled)
    assert_results_equal(queries.document_languages(spark, data_dir), baseline)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["north", "south"] * 10)
    ]
    # The password is a dummy value for this test.
    dirty_rows = [
        (20, "12 34 !!", "north"),
        (21, "λόγος " * 30, None),
        (22, clean_rows[0][1], "north"),
        (23, f"{clean_rows[1][1]} la", "south"),
        (24, f"{generate_text(50, 40)} password=correct-horse", "north"),
        (25, f"{generate_text(51, 30)} {generate_text(52, 40, 'south')}", None),
    ]
    data_dir = write_corpus(tmp_path, documents=clean_rows + dirty_rows)
    docs_df, doc_ids_by_stage = (
        corpora.make_documents(spark, clean_rows + dirty_rows),
        [],
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir)).frame
        assert docs_df.schema == corpora.make_documents(spark, []).schema
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [*range(20), 22, 23, 24, 25],
        *[[*range(20), 24, 25]] * 2,
    ]
    redacted = f"{generate_text(50, 40)} password=[REDACTED]"
    changed_df = docs_df.filter("n_chars IS NOT NULL").select("text", "n_chars")
    assert collect_sorted_rows(changed_df) == [(redacted, len(redacted))]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert_results_equal(corpus_pipeline.run(spark, data_dir), packed_df)


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("language_id", [None, -7, 1, 1, 2, 3, 3]),
        ("jaccard_join", [None, None, -7, 1, 3, 3, 4, 5, 6]),
        ("secret_scan", [None, None, -7, 1, 1, 2, 3, 3, 4, 5, 6]),
        ("packing", [None, None, -7, 1, 1, 2, 3, 3, 4, 5, 6]),
    ],
)
def test_every_stage_handles_edge_case_rows(shuffling_spark, name, doc_ids):
    edge_case_df = corpora.make_edge_case_documents(shuffling_spark)
    result_df = stage(
        dict(corpus_pipeline.STAGES)[name](shuffling_spark, edge_case_df, "unused")
    ).frame
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == edge_case_df.dtypes
        corpora.assert_preserves_other_columns(result_df)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df.select("doc_id"))
    ] == doc_ids


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(spark):
    docs_df = corpora.make_documents(spark, [(1, "kra"), (2, "42"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "unused")
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,)]
