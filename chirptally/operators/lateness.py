"""Lag between event time and arrival time, and the late data a streaming job would drop."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, inline, unix_millis

from chirptally.functions.times import HOUR, arrival_window, event_ms, floor_to
from chirptally.plans.columns import with_column_once
from chirptally.plans.joins import join_lookup
from chirptally.plans.running import with_preceding_max, with_preceding_sum
from chirptally.plans.staging import FIELD_BYTES, stage

# Block sizes: about four minutes for lag; about one second and three days for arrival time.
_LAG_BLOCKS_MS = (1 << 18,)
_ARRIVAL_BLOCKS_US = (1 << 20, 1 << 38)


def with_event_time(tweets: DataFrame) -> DataFrame:
    """Add the event time as ``event_ms`` and drop tweets that have none."""
    return with_column_once(tweets, "event_ms", event_ms()).filter(
        "event_ms IS NOT NULL"
    )


def arrival_lag(tweets: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum lag per hour, in milliseconds.

    ``moved`` counts tweets whose arrival window differs from their event-time window. Percentiles
    are computed from a lag histogram to avoid sorting an hour's tweets in a single partition.
    """
    window_ms = window_seconds * 1000
    events = with_event_time(tweets).withColumn(
        "arrival_ms", unix_millis("received_at")
    )
    window_differs = floor_to("arrival_ms", window_ms) != floor_to(
        "event_ms", window_ms
    )
    histogram = stage(
        events.groupBy(
            arrival_window(HOUR, "hour_start"), expr("arrival_ms - event_ms AS lag")
        ).agg(expr("count(1) AS tweets"), count_if(window_differs).alias("moved")),
        hours=expr(f"coalesce((max(hour_start) - min(hour_start)) DIV {HOUR} + 1, 0)"),
    )
    hourly_totals = histogram.frame.groupBy("hour_start").agg(
        expr("sum(tweets) AS size")
    )
    hourly_totals_bytes = histogram.metrics["hours"] * 2 * FIELD_BYTES
    cumulative = with_preceding_sum(
        histogram.frame, ["hour_start"], "lag", "tweets", "below", _LAG_BLOCKS_MS
    )
    return (
        join_lookup(cumulative, hourly_totals, ["hour_start"], hourly_totals_bytes)
        .groupBy("hour_start")
        .agg(
            expr("sum(tweets) AS n_tweets"),
            expr("min(IF(2 * (below + tweets) >= size, lag, NULL)) AS median_ms"),
            expr("min(IF(100 * (below + tweets) >= 99 * size, lag, NULL)) AS p99_ms"),
            expr("max(lag) AS max_ms"),
            expr("sum(moved) AS moved"),
        )
    )


def compute_watermark_drops(
    tweets: DataFrame, window_seconds: Sequence[int], delay_seconds: Sequence[int]
) -> DataFrame:
    """Count the tweets that a watermark would drop, for each window length and watermark delay.

    A tweet is dropped if its window end plus the delay is at or before its ``horizon``: the
    maximum event time among the tweets that arrived strictly before it.
    """
    step_ms = math.gcd(*window_seconds) * 1000
    arrivals = stage(
        with_event_time(tweets)
        .groupBy(
            expr("unix_micros(received_at) AS arrival"),
            floor_to("event_ms", step_ms).alias("written"),
        )
        .agg(expr("count(1) AS tweets"), expr("max(event_ms) AS latest"))
    ).frame
    with_horizon = with_preceding_max(
        arrivals, [], "arrival", "latest", "horizon", _ARRIVAL_BLOCKS_US
    )
    scenario_exprs = [f"""named_struct(
            'window_seconds', {window}L,
            'delay_seconds', {delay}L,
            'n_tweets', coalesce(sum(tweets), 0),
            'lost', coalesce(sum(tweets) FILTER (
                WHERE written - pmod(written, {window * 1000}) + {(window + delay) * 1000}
                    <= horizon
            ), 0)
        )""" for window in window_seconds for delay in delay_seconds]
    totals = with_horizon.selectExpr(f"array({', '.join(scenario_exprs)}) AS choices")
    return totals.select(inline("choices"))
