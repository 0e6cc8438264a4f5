"""Skew-tolerant joins between a large DataFrame and a lookup table."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, spark_partition_id

from chirptally.plans.columns import quoted, unique_column_name

BROADCAST_SETTING = "spark.chirptally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# A key with more than this fraction of the rows is salted across all shuffle partitions.
HOT_SHARE = 0.001

# A stream cannot be scanned for hot keys in advance, so every key gets this many salt values.
_STREAM_SALTS = 16

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def fits_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether a table of ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame, size_bytes: float) -> DataFrame:
    """Add a broadcast hint if the measured ``size_bytes`` allows; otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    size_bytes: float,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key and is at most ``size_bytes``.

    A small lookup table is broadcast. A large one uses a salted shuffle join, which scans ``df``
    twice unless it is streaming. ``how`` is any inner or left-sided join type.
    """
    if fits_broadcast(df.sparkSession, size_bytes):
        return df.join(broadcast(lookup_df), list(on), how)
    salter = JoinSalter(df, on)
    return (
        salter.scatter(df)
        .join(salter.copy(lookup_df), salter.keys, how)
        .drop(salter.salt)
    )


class JoinSalter:
    """Salts both sides of a shuffle join on ``keys`` to spread hot keys across tasks.

    A single bounded-memory pass over ``df`` finds at most ``1 / HOT_SHARE`` candidate hot keys.
    The candidates affect only partitioning, never the join result.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        self.salt = unique_column_name(df, "salt")
        self.keys = [*on, self.salt]
        if df.isStreaming:
            self._spread = str(_STREAM_SALTS)
            return
        key_hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
        hot_hashes = (
            df.selectExpr(f"{key_hash_sql} AS key")
            .freqItems(["key"], HOT_SHARE)
            .first()[0]
        )
        is_hot = (
            f"{key_hash_sql} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
            if hot_hashes
            else "false"
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._spread = f"IF({is_hot}, {num_partitions}, 1)"

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column derived from a hash of each row and its partition ID.

        This also spreads exact duplicates, and a retried task assigns each row the same salt.
        """
        hashable_cols = [
            quoted(name)
            for name, dtype in df.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        salt = pmod(F.hash(spark_partition_id(), *hashable_cols), expr(self._spread))
        return df.withColumn(self.salt, salt)

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row for every possible salt value of its key."""
        return lookup_df.withColumn(
            self.salt, expr(f"explode(sequence(0, {self._spread} - 1))")
        )
