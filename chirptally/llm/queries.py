"""Predefined queries that run each corpus operator on a full table with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, transform

from chirptally.llm.inputs import (
    BYTE_PAIR_TOKENIZER,
    PIECE_MODEL,
    read_corpus_table,
    resolve_tokenizer_path,
)
from chirptally.llm.jaccard_join import JaccardJoin
from chirptally.llm.language_id import fit_language_model, identify_languages
from chirptally.llm.merge_dropout import decode_pieces, encode_pieces
from chirptally.llm.packing import chunk_documents, pack_pieces
from chirptally.llm.sharding import shuffle_into_shards, write_shards
from chirptally.llm.token_counts import count_tokens
from chirptally.llm.url_filter import classify_urls
from chirptally.llm.vector_search import build_vector_index, find_nearest_neighbours
from chirptally.sources.folders import create_scratch_folder

CONTEXT_TOKENS = 4096
SEQUENCE_LENGTH = 1024
END_ID = 0
SHARDS = 40

# Storage overhead per record, excluding its text.
_RECORD_BYTES = 16

_URL_RULES = """
SELECT * FROM (VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
) AS rules(host, path, verdict)
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by fixed-point inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        """transform(
            embedding, x -> IF(abs(x) < double('inf'), floor(1024 * double(x)), NULL)
        ) AS embedding""",
    )
    return find_nearest_neighbours(
        build_vector_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a quarter from model training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _listed(col("spans"), "lang").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity on 5-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).classes()


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise each document with 10% BPE dropout and check whether the text round-trips."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model_path)
    return decode_pieces(encoded, model_path).selectExpr(
        "doc_id",
        "ids",
        "bigint(coalesce(array_size(ids), 0)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded <=> text AS lossless",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shuffled documents to shards balanced by row count and return a manifest."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    )
    return write_shards(
        sharded, output_dir or create_scratch_folder(spark, "shards").path
    ).selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {_RECORD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(_URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = f"""
WITH rests AS (
    SELECT page_id,
        CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest
    FROM pages
), places AS (
    SELECT page_id, split_part(split_part(rest, '?', 1), '#', 1) AS place,
        split_part(place, '/', 1) AS written, place[length(written) + 1:] AS path,
        translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM places p LEFT JOIN ({_URL_RULES}) r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(
        documents, tokenizer_path, SEQUENCE_LENGTH, END_ID
    ).selectExpr("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens")
    return pack_pieces(chunks, SEQUENCE_LENGTH)


def _listed(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
