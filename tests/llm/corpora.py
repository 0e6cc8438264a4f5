"""Builders for small test corpora. All languages, words and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chirptally.llm.inputs import SCHEMAS

SYLLABLES = {
    "north": ["kra", "stol", "vin", "drek", "ulf", "mark", "sko"],
    "south": ["la", "mio", "ña", "pé", "ro", "ci", "bue"],
    "east": ["да", "нет", "ми", "ро", "сло", "жу", "ка"],
}

# Names that collide with operators' output or temporary columns, plus some that need quoting.
CLASHING_COLUMNS = """
    score spans lang_pred ids decoded n_tokens fingerprint secrets class_id n_links shard slot host
    path rule verdict start length offset sequence_id id key row bucket digest node labels count
    rank vector cells lot number document _outputs _salt _digest _kept _first _piece a.b
""".split() + ["two words"]

# Text built from characters that are edge cases for tokenizers and regexes.
TRICKY_TEXT = st.lists(
    st.sampled_from(
        [
            *"ab esdt'1!.▁\n\r\t\0\x1c\x85\xa0é²語😀\u0301\u3000\U00010348",
            "  ",
            "'ll",
            "'re",
            "the",
        ]
    ),
    max_size=40,
).map("".join)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate ``num_words`` words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(1, 250_000)

EDGE_CASE_DOCUMENTS = [
    (1, generate_text(2, 40), "north", "web", 1),
    (1, generate_text(2, 40), "north", "web", 1),
    (2, generate_text(2, 40), None, None, None),
    (3, generate_text(3, 40, "south"), "south", "web", 0),
    (3, generate_text(4, 40, "south"), "south", "web", 0),
    (None, generate_text(5, 40), "north", "web", 0),
    (4, None, "north", "web", None),
    (5, "", "south", "web", 0),
    (6, " \n", "south", "web", 2),
    (-7, LONG_TEXT, "north", "book", len(LONG_TEXT)),
    (None, None, None, None, None),
]


def table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions. Omitted trailing columns are null."""
    return spark.createDataFrame(table(rows, schema), schema).coalesce(2)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    clashing_columns = {name: lit("mine") for name in CLASHING_COLUMNS}
    complex_columns = {
        "tags": expr("map('a', 1)"),
        "seen": expr("array(timestamp_seconds(1))"),
    }
    return df.withColumns(clashing_columns | complex_columns)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))


def assert_preserves_other_columns(result: DataFrame, *output_columns: str) -> None:
    """Assert each clashing column appears once and is unchanged unless in ``output_columns``."""
    assert all(result.columns.count(name) == 1 for name in CLASHING_COLUMNS)
    passthrough_columns = [
        f"`{name}`" for name in CLASHING_COLUMNS if name not in output_columns
    ]
    assert {
        value for row in result.select(*passthrough_columns).collect() for value in row
    } == {"mine"}


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables; omitted tables are empty. Requires an active Spark session."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            table(tables.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
