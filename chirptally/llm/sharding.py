"""Shuffle a corpus into uniformly random order using a two-pass external shuffle.

The first pass partitions rows by seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation of all
rows, which is then split into shards.
"""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chirptally.plans.columns import quoted
from chirptally.plans.joins import join_lookup
from chirptally.plans.ranking import rank_all
from chirptally.plans.running import with_preceding_sum
from chirptally.plans.shipping import ship_package
from chirptally.plans.staging import FIELD_BYTES, stage

BUCKET_BYTES = 16 << 20

_BUCKETS_PER_BLOCK = 4096


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot`` within it, consecutive from 0.

    Shard row counts differ by at most one. The order depends only on ``seed``, the ids and the
    number of buckets, which is derived from the total text size (null text counts as zero bytes).
    Duplicate texts are shuffled like any other rows. Rows with null or duplicate ids are all kept
    and spread across buckets, regardless of how many there are.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(df.sparkSession)
    payload_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    text = col(quoted(text_col))
    num_rows, text_bytes = df.agg(
        count("*"), zeroifnull(F.sum(octet_length(text)))
    ).first()
    num_buckets = max(
        math.ceil(
            (text_bytes + num_rows * FIELD_BYTES * len(payload_cols)) / bucket_bytes
        ),
        1,
    )

    key = xxhash64(lit(seed).cast("long"), col(quoted(id_col)))
    keyed = df.select(key.alias("key"), struct(*map(quoted, payload_cols)).alias("row"))
    bucketed = _with_distinct_keys(keyed).withColumn(
        "bucket", pmod("key", lit(num_buckets))
    )
    bucket_counts = stage(bucketed.groupBy("bucket").count()).frame
    bucket_offsets = with_preceding_sum(
        bucket_counts, [], "bucket", "count", "origin", [_BUCKETS_PER_BLOCK]
    )
    schema = (
        StructType([bucketed.schema["row"]]).add("shard", "integer").add("slot", "long")
    )

    def shuffle_bucket(bucket: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        # Input order is non-deterministic, so sort by key before shuffling.
        order = np.argsort(bucket["key"].to_numpy()).tolist()
        fisher_yates(order, random.Random(f"{seed}/{bucket_offset['bucket'][0]}"))
        positions = bucket_offset["origin"][0].as_py() + np.arange(len(order))
        shard_ids = np.arange(num_shards)
        shard_starts = shard_ids * (num_rows // num_shards) + np.minimum(
            shard_ids, num_rows % num_shards
        )
        shard = np.searchsorted(shard_starts, positions, "right").astype(np.int32) - 1
        shuffled = bucket["row"].take(order).cast(to_arrow_type(schema["row"].dataType))
        return pa.table(
            {"row": shuffled, "shard": shard, "slot": positions - shard_starts[shard]}
        )

    cogrouped = bucketed.groupBy("bucket").cogroup(bucket_offsets.groupBy("bucket"))
    return cogrouped.applyInArrow(shuffle_bucket, schema).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to the new folder ``path`` and read it back.

    Each shard is a ``shard=N`` partition of Parquet files, with each file sorted by ``slot``.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.select(*map(quoted, sharded.columns))


def fisher_yates(items: list, rng: random.Random) -> None:
    """Shuffle in place using only ``random()``, whose output is stable across Python versions."""
    for i in range(len(items) - 1, 0, -1):
        j = int(rng.random() * (i + 1))
        items[i], items[j] = items[j], items[i]


def _with_distinct_keys(df: DataFrame) -> DataFrame:
    """Salt duplicate keys by rehashing each with the row's rank within the key, by content."""
    duplicate_keys = stage(df.groupBy("key").count().where("count > 1").select("key"))
    if not duplicate_keys.rows:
        duplicate_keys.release()
        return df
    unique_rows = join_lookup(
        df, duplicate_keys.frame, ["key"], duplicate_keys.size, "left_anti"
    )
    # Rows that differ only in the generated copy id are interchangeable.
    duplicate_rows = join_lookup(
        df, duplicate_keys.frame, ["key"], duplicate_keys.size, "left_semi"
    ).selectExpr(
        "*", "xxhash64(string(row)) AS content", "monotonically_increasing_id() AS copy"
    )
    ranked = rank_all(stage(duplicate_rows).frame, ["key"], ["content", "copy"])
    return unique_rows.union(ranked.select(xxhash64("key", "rank"), "row"))
