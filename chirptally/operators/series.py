"""Time series over mention counts: rows of ``(window_start, entity, mentions)``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, lit

from chirptally.functions.times import arrival_window
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.posts import is_non_empty
from chirptally.plans.ranking import unique_top_per_group
from chirptally.plans.running import with_preceding_sum, with_trailing_aggregates
from chirptally.plans.staging import stage

# Running sums are partitioned into blocks of this many windows.
_BLOCK_WINDOWS = 8192


@dataclass(frozen=True)
class Timeline:
    """``length`` consecutive windows of ``seconds`` each, the first starting at ``start``."""

    start: int
    length: int
    seconds: int

    @classmethod
    def spanning(cls, df: DataFrame, window_seconds: int) -> "Timeline":
        """Build a timeline from the first to the last arrival window in ``df``."""
        windows = df.select(arrival_window(window_seconds))
        first, last = windows.selectExpr(
            "min(window_start)", "max(window_start)"
        ).first()
        if first is None:
            return cls(0, 0, window_seconds)
        return cls(first, (last - first) // window_seconds + 1, window_seconds)

    def window_start(self, index: int) -> int:
        """Return the start of the window at the 0-based ``index``."""
        return self.start + index * self.seconds

    def windows(self, spark: SparkSession, first_index: int = 0) -> DataFrame:
        """Return one ``(cycle, window_start)`` row per window, with 1-based cycles."""
        return spark.range(first_index, self.length).selectExpr(
            "id + 1 AS cycle", f"{self.start} + id * {self.seconds} AS window_start"
        )


def count_tweets_per_cycle(tweets: DataFrame, timeline: Timeline) -> DataFrame:
    """Count all tweets and tweets with hashtag metadata per cycle, including empty cycles."""
    tweet_counts = tweets.groupBy(arrival_window(timeline.seconds)).agg(
        expr("count(1) AS n_tweets"),
        count_if(is_non_empty("entities.hashtags.text")).alias("with_hashtag"),
    )
    cycles = timeline.windows(tweets.sparkSession).join(
        tweet_counts, "window_start", "left"
    )
    return cycles.fillna(0).select("cycle", "window_start", "n_tweets", "with_hashtag")


def zero_fill(
    counts: DataFrame, timeline: Timeline, dictionary: EntityDictionary
) -> DataFrame:
    """Return one row per entity and cycle, filling missing mention counts with 0."""
    grid = dictionary.for_each_entity(timeline.windows(counts.sparkSession))
    return grid.join(counts, ["window_start", "entity"], "left").selectExpr(
        "entity", "cycle", "window_start", "coalesce(mentions, 0) AS mentions"
    )


def with_cumulative_mentions(series: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``cumulative``: the entity's mentions up to and including each window."""
    block_sizes = [window_seconds * _BLOCK_WINDOWS]
    preceding_sums = with_preceding_sum(
        stage(series).frame,
        ["entity"],
        "window_start",
        "mentions",
        "cumulative",
        block_sizes,
    )
    return preceding_sums.withColumn("cumulative", expr("cumulative + mentions"))


def share_of_voice(
    counts: DataFrame, dictionary: EntityDictionary, window_seconds: int
) -> DataFrame:
    """Return each entity's ``share``, ``rank`` and ``previous_share`` per window with mentions."""
    counts = stage(counts).frame
    totals = counts.groupBy("window_start").agg(expr("sum(mentions) AS total"))
    shares = (
        dictionary.for_each_entity(totals)
        .join(counts, ["window_start", "entity"], "left")
        .fillna(0)
        .selectExpr("window_start", "entity", "mentions", "mentions / total AS share")
    )
    rank = F.rank().over(Window.partitionBy("window_start").orderBy(desc("mentions")))
    ranked = shares.withColumn("rank", rank.cast("bigint"))
    aggregates = {"previous_share": F.max("share")}
    return with_trailing_aggregates(
        ranked, ["entity"], "window_start", window_seconds, aggregates
    )


def lead_spells(counts: DataFrame, window_seconds: int) -> DataFrame:
    """Find maximal runs of consecutive windows in which one entity alone has the most mentions."""
    leaders = unique_top_per_group(counts, ["window_start"], "entity", "mentions")
    leaders = leaders.withColumn("seconds", lit(window_seconds))
    block_sizes = [window_seconds * _BLOCK_WINDOWS]
    time_in_lead = with_preceding_sum(
        stage(leaders).frame, ["entity"], "window_start", "seconds", "led", block_sizes
    )
    # Gaps and islands: ``window_start`` minus the time already spent in the lead is constant
    # within a streak and differs between an entity's streaks.
    streaks = time_in_lead.groupBy("entity", expr("window_start - led AS spell")).agg(
        expr("min(window_start) AS spell_start"),
        expr("max(window_start + seconds) AS spell_end"),
        expr("count(1) AS windows"),
        expr("sum(mentions) AS mentions"),
    )
    return streaks.select("spell_start", "spell_end", "entity", "windows", "mentions")


def detect_spikes(
    counts: DataFrame,
    timeline: Timeline,
    baseline_windows: int = 40,
    z_threshold: int = 3,
    min_mentions: int = 3,
) -> DataFrame:
    """Find windows with mentions over ``z_threshold`` standard deviations above the trailing mean.

    The comparison uses exact integer arithmetic, so a count right at the threshold is not a spike.
    """
    decimal_mentions = "CAST(mentions AS DECIMAL(18, 0))"
    sums = {
        "total": expr(f"sum({decimal_mentions})"),
        "squares": expr(f"sum({decimal_mentions} * {decimal_mentions})"),
    }
    lookback = baseline_windows * timeline.seconds
    return (
        with_trailing_aggregates(counts, ["entity"], "window_start", lookback, sums)
        .fillna(0, list(sums))
        .selectExpr(
            "*",
            f"{baseline_windows} * {decimal_mentions} - total AS excess",
            f"{baseline_windows} * squares - total * total AS spread",
        )
        .filter(
            f"window_start >= {timeline.start + lookback} AND mentions >= {min_mentions}"
        )
        .filter(f"excess > 0 AND excess * excess > {z_threshold**2} * spread")
        .selectExpr(
            "window_start",
            "entity",
            "mentions",
            f"double(total) / {baseline_windows} AS baseline_mean",
            f"sqrt(spread) / {baseline_windows} AS baseline_sd",
        )
    )
