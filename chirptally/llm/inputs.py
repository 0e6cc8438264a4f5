"""Input tables and tokenizer files for the built-in corpus queries."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (see ``SCHEMAS``) from a Parquet file or directory in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get(TOKENIZER_ENV_VAR)
    if not base_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_ENV_VAR}"
        )
    return os.path.join(base_dir, name)
