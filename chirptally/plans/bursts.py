"""Gap-based sessionization that avoids sorting each key's individual events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag


def assign_session_ids(
    buckets_df: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Add ``burst``, a session ID that increments when a key is inactive for longer than ``gap``.

    ``buckets_df`` has one row per key and time bucket no longer than ``gap``, with the bucket's
    ``first`` and ``last`` timestamps. A session boundary cannot fall inside a bucket, so even a
    hot key needs only one row per bucket, regardless of its event count.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    is_new_session = col("first") - lag("last").over(window) > gap
    flagged_df = buckets_df.withColumn("_opens", is_new_session)
    return flagged_df.withColumn("burst", count_if("_opens").over(window)).drop(
        "_opens"
    )
