"""Bot detection signals, and the effect of suspected bots on mention counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    timestamp_millis,
    unix_seconds,
)

from chirptally.functions.times import HOUR, event_ms, floor_to
from chirptally.operators.amplification import MESSAGE_EXPR
from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.mentions import count_mentions
from chirptally.plans.joins import join_lookup
from chirptally.plans.staging import stage, staging_scope

# Maximum contribution of each signal. App and profile alone cannot reach SUSPECT_SCORE.
WEIGHTS = {"pace": 0.8, "rhythm": 0.7, "repetition": 0.6, "app": 0.3, "profile": 0.15}

SUSPECT_SCORE = 0.5

# A signal based on this many tweets after the first gets half weight.
_HALF_CONFIDENCE_COUNT = 8


def compute_automation_scores(tweets: DataFrame) -> DataFrame:
    """Return each account's ``n_tweets``, five 0-1 signals, combined ``score`` and ``suspect``.

    - ``pace``: a high number of tweets per active hour;
    - ``rhythm``: intervals between tweets that vary far less than expected by chance;
    - ``repetition``: duplicate messages, ignoring @mentions and URLs;
    - ``app``: how much of its apps' output comes from accounts with one of those three signals;
    - ``profile``: unverified, with a high following-to-follower ratio.
    """
    event_time = coalesce(timestamp_millis(event_ms()), "received_at")
    authored_tweets = tweets.filter("user_id IS NOT NULL")
    with staging_scope() as keep:
        posts = stage(
            authored_tweets.groupBy("user_id", "id").agg(
                F.min(unix_seconds(event_time)).alias("second"),
                expr(f"min(xxhash64(coalesce({MESSAGE_EXPR}, string(id)))) AS message"),
                expr("coalesce(min(source), '') AS source"),
                expr(
                    "max(user.friends_count / (abs(user.followers_count + 0D) + 1)) AS follows"
                ),
                expr("bool_or(user.verified) AS verified"),
            )
        ).frame
        accounts = stage(_compute_account_signals(posts)).frame
        signals = accounts.join(_compute_app_signal(posts, accounts), "user_id")
        human_score = " * ".join(
            f"(1 - {weight}D * {signal})" for signal, weight in WEIGHTS.items()
        )
        scored = signals.select(
            "user_id",
            "n_tweets",
            *(F.round(signal, 6).alias(signal) for signal in WEIGHTS),
            expr(f"round(1 - {human_score}, 6) AS score"),
        )
        return keep(
            stage(scored.withColumn("suspect", col("score") >= SUSPECT_SCORE))
        ).frame


def count_mentions_without_suspects(
    tweets: DataFrame, scores: DataFrame, dictionary: EntityDictionary
) -> DataFrame:
    """Count every entity's ``mentions``, in total and ``without_suspects``."""
    by_account = count_mentions(tweets, dictionary, "user_id")
    with_flags = by_account.join(scores.select("user_id", "suspect"), "user_id", "left")
    zero_counts = dictionary.entries.selectExpr("entity", "0L AS mentions")
    return (
        with_flags.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            expr("sum(mentions) AS mentions"),
            expr("sum(IF(suspect, 0, mentions)) AS without_suspects"),
        )
    )


def _compute_account_signals(posts: DataFrame) -> DataFrame:
    account_stats = posts.groupBy("user_id").agg(
        expr("count(1) AS n_tweets"),
        expr("count(DISTINCT message) AS messages"),
        expr("IF(bool_or(verified), NULL, max(follows)) AS follows"),
    )
    confidence = expr(f"(n_tweets - 1) / (n_tweets - 1 + {_HALF_CONFIDENCE_COUNT})")
    return account_stats.join(_compute_timing_stats(posts), "user_id").select(
        "user_id",
        "n_tweets",
        _ramp("n_tweets / hours", 15, 60).alias("pace"),
        (_ramp("1 - variation", 0.3, 0.8) * confidence).alias("rhythm"),
        (_ramp("1 - messages / n_tweets", 0.1, 0.5) * confidence).alias("repetition"),
        _ramp("log10(follows + 1)", 1, 3).alias("profile"),
    )


def _compute_timing_stats(posts: DataFrame) -> DataFrame:
    """Compute each account's active ``hours`` and the coefficient of ``variation`` of its gaps.

    Gaps between tweets are aggregated hourly over distinct seconds, so even the busiest account
    needs only arrays of at most 3,600 values and then one row per hour.
    """
    hourly = posts.groupBy("user_id", floor_to("second", HOUR).alias("hour")).agg(
        expr("sort_array(collect_set(second)) AS seconds")
    )
    squared_gaps = "transform(seconds, (second, at) -> pow(second - seconds[greatest(at - 1, 0)], 2))"
    hourly = hourly.selectExpr(
        "user_id",
        "size(seconds) AS moments",
        "array_min(seconds) AS first",
        "array_max(seconds) AS last",
        f"aggregate({squared_gaps}, 0D, (total, square) -> total + square) AS squares",
    )
    boundary_gap = col("first") - lag("last").over(
        Window.partitionBy("user_id").orderBy("first")
    )
    num_gaps = "(sum(moments) - 1)"
    span = "max(last) - min(first)"
    ratio = f"try_divide({num_gaps} * sum(squares + pow(coalesce(pause, 0), 2)), pow({span}, 2))"
    return (
        hourly.withColumn("pause", boundary_gap)
        .groupBy("user_id")
        .agg(
            expr("count(1) AS hours"),
            expr(
                f"IF({num_gaps} > 1, sqrt(greatest({ratio} - 1, 0)), NULL) AS variation"
            ),
        )
    )


def _compute_app_signal(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    max_signals = accounts.selectExpr(
        "user_id", "greatest(pace, rhythm, repetition) AS conduct"
    )
    usage = stage(
        posts.groupBy("user_id", "source").count().join(max_signals, "user_id")
    )
    app_scores = usage.frame.groupBy("source").agg(
        expr("sum(conduct * count) / sum(count) AS app")
    )
    scored_usage = join_lookup(usage.frame, app_scores, ["source"], usage.size)
    return scored_usage.groupBy("user_id").agg(
        expr("sum(app * count) / sum(count) AS app")
    )


def _ramp(value: str, low: float, high: float) -> Column:
    """Scale ``value`` linearly from ``[low, high]`` to [0, 1] and clamp it. Nulls map to 0."""
    return expr(f"least(greatest(({value} - {low}D) / {high - low}D, 0), 1)")
