"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. Null, empty and very long texts, null and duplicate ids,
extra columns and empty tables are all supported; each stage documents how it handles them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from chirptally.llm.inputs import (
    BYTE_PAIR_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from chirptally.llm.jaccard_join import JaccardJoin
from chirptally.llm.language_id import fit_language_model, identify_languages
from chirptally.llm.packing import chunk_documents, pack_pieces
from chirptally.llm.queries import END_ID, SEQUENCE_LENGTH
from chirptally.llm.secret_scan import redact_secrets
from chirptally.plans.staging import union_staged, stage, staging_scope
from chirptally.session import build_session

# Below this score, either no language covers half of the text or it is too short to classify.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mainly in one of the languages learned from the labels.

    Null texts and texts without letters are also dropped. Only the text is classified, so a
    document's own label may be null or wrong. If no document is labelled, every text that
    contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_docs = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    return scored_docs.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping each group's lowest id.

    Null texts are never treated as duplicates and are kept.
    """
    return JaccardJoin(docs).one_per_class()


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for modified texts.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    redacted = redact_secrets(docs.select("text", struct("*").alias("document")))
    is_unchanged = col("text").eqNullSafe(col("document.text"))
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Every row is packed; a null text produces only the end token.
    """
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_result = None
    for _, transform in STAGES:
        with staging_scope() as retain:
            staged_result = retain(stage(transform(spark, docs, sf_dir)))
        if previous_result is not None:
            previous_result.release()
        docs = union_staged([staged_result])
        previous_result = staged_result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
