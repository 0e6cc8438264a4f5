"""Row-level views of tweets: projections, tokens and previews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    when,
)

from chirptally.functions.times import arrival_window
from chirptally.plans.ranking import top_per_group


def is_non_empty(array_col: Column | str) -> Column:
    """Return whether an array has elements; false for a null array."""
    return coalesce(array_size(array_col) > 0, lit(False))


def join_with_spaces(array_col: Column | str) -> Column:
    """Join an array's elements with single spaces; return null for an empty or null array."""
    return when(is_non_empty(array_col), array_join(array_col, " "))


def select_post_fields(tweets: DataFrame) -> DataFrame:
    """Project archived tweets to ID, follower count, text and the hashtags in their metadata."""
    return tweets.select(
        "id",
        col("user.followers_count").alias("followers"),
        "text",
        join_with_spaces("entities.hashtags.text").alias("hashtags"),
        is_non_empty("entities.hashtags.text").alias("has_hashtag"),
    )


def explode_tokens(tweets: DataFrame, tokens: Column) -> DataFrame:
    """Explode ``tokens`` into ``(id, position, token)`` rows with 1-based positions."""
    exploded = tweets.select("id", posexplode(tokens).alias("offset", "token"))
    return exploded.selectExpr("id", "offset + 1L AS position", "token")


def preview_lines(lines: DataFrame, window_seconds: int, size: int) -> DataFrame:
    """Return the first ``size`` lines of each window, with ``position`` and ``has_more``."""
    windowed = lines.select("*", arrival_window(window_seconds))
    # Fetch one extra line to detect whether the preview is truncated.
    first_lines = top_per_group(
        windowed, ["window_start"], ["received_at", "line_id"], size + 1
    )
    has_more = F.max("rank").over(Window.partitionBy("window_start")) > size
    preview = first_lines.withColumn("has_more", has_more).filter(f"rank <= {size}")
    return preview.withColumnRenamed("rank", "position")
