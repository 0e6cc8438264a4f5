"""Compute DataFrame columns with NumPy or Arrow functions, in blocks of bounded size."""

from collections.abc import Callable, Iterable, Sequence

# Spark only infers the UDF type from the ``typing`` versions of these type hints.
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chirptally.llm.arrays import Ragged, iter_weighted_slices
from chirptally.plans.columns import quoted, unique_column_name
from chirptally.plans.shipping import ship_package

# Intermediate arrays are tens of times larger than their input, so batches are split into blocks.
BLOCK_BYTES = 1 << 20

# Spark's default batch size is 64 MB, and the JVM and Python each hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_VALUE_BYTES = 8

Values = pa.Array | np.ndarray | list


def to_valid_utf8(name: str) -> Column:
    """Cast column ``name`` to string, replacing invalid UTF-8 so that Python can decode it."""
    return make_valid_utf8(col(quoted(name)).cast("string"))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_pylist()


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[Values]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``. Only ``inputs`` are sent to Python, and nothing is shuffled.

    ``func`` takes an Arrow array for each input and returns an array for each output.
    """
    _prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_weighted_slices(
                sum(map(_estimate_row_bytes, columns)), block_bytes
            ):
                results = func(*(column[row_slice] for column in columns))
                arrays = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        _release_memory()

    struct_col = unique_column_name(df, "outputs")
    computed = df.withColumn(
        struct_col, arrow_udf(process_batches, output_schema)(*inputs)
    )
    return computed.withColumns(
        {name: col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Values]]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's blocks; it yields any number of batches of ``schema``."""
    _prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_weighted_slices(
                sum(map(_estimate_row_bytes, batch.columns)), block_bytes
            )
        )
        for results in func(blocks):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(results, fields)
            ]
            yield pa.record_batch(arrays, schema=pa.schema(fields))
        _release_memory()

    return df.mapInArrow(process_batches, output_schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless it is already set."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS, since a reused worker would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_array(values: Values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    """Estimate the size of each row in bytes."""
    if isinstance(column, pa.StructArray):
        return sum(map(_estimate_row_bytes, column.flatten()))
    if isinstance(column, pa.ListArray):
        lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        if pa.types.is_primitive(column.type.value_type):
            return (lengths + 1) * _VALUE_BYTES
        return (
            Ragged.of_lengths(_estimate_row_bytes(column.flatten()), lengths).sums()
            + _VALUE_BYTES
        )
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return (
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            + _VALUE_BYTES
        )
    return np.full(len(column), _VALUE_BYTES)
