"""Batch and streaming readers for the input tables. Each is a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from chirptally.sources.folders import is_file
from chirptally.sources.schemas import SCHEMAS

# Cap the input per core in each micro-batch to limit reprocessing after a failure mid-backlog.
BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_version(table: DataFrame) -> str:
    """Fingerprint a :func:`read_table` result to detect added, removed or modified files."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    files = table.select(*metadata_columns).distinct()
    return files.selectExpr(
        "concat('v', hex(coalesce(bit_xor(xxhash64(*)), 0)))"
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table ``name`` from ``data_dir``, including files added later."""
    path = f"{data_dir}/{name}.parquet"
    return stream_files(spark, path, "parquet", SCHEMAS[name], files_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or the existing and new files in a directory."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is None:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)
