"""Data quality metrics for the raw feed: invalid lines, duplicate deliveries and outages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chirptally.functions.times import arrival_window, floor_to
from chirptally.plans.joins import join_lookup
from chirptally.plans.running import with_preceding_max
from chirptally.plans.staging import stage
from chirptally.sources.feed import MALFORMED, NO_TEXT, decode_lines

_MICROS_PER_SECOND = 1_000_000
_BLOCK_SLOTS = 8192

# Maps each per-window metric to the SQL condition for the lines it counts.
_OUTCOME_CONDITIONS = {
    "accepted": "reason IS NULL",
    "no_text": f"reason = '{NO_TEXT}'",
    "malformed": f"reason = '{MALFORMED}'",
    "limit_notices": f"reason = '{NO_TEXT}' AND limit_notice",
}


def feed_health(lines: DataFrame, window_seconds: int) -> DataFrame:
    """Count each window's lines by outcome, with duplicate accepted lines as ``repeats``.

    Every accepted line after the first with the same value is a duplicate, so only the window
    of each value's first occurrence is needed. Values are compared by their SHA-256 digests.
    """
    outcomes = decode_lines(lines, "limit_notice").select(
        arrival_window(window_seconds),
        "reason",
        "limit_notice",
        expr("IF(reason IS NULL, unhex(sha2(value, 256)), NULL) AS digest"),
    )
    # Compute both groupings in a single pass, because parsing the lines dominates the cost.
    grouped = outcomes.groupingSets(
        [["window_start"], ["digest"]], "window_start", "digest"
    ).agg(
        expr("min(window_start) AS first_window"),
        *(
            expr(f"count_if({cond}) AS {name}")
            for name, cond in _OUTCOME_CONDITIONS.items()
        ),
    )
    window_counts = grouped.groupBy("first_window").agg(
        expr("count(digest) AS firsts"),
        *(
            expr(f"sum(IF(window_start IS NULL, 0, {name})) AS {name}")
            for name in _OUTCOME_CONDITIONS
        ),
    )
    return window_counts.selectExpr(
        "first_window AS window_start",
        "accepted + no_text + malformed AS lines",
        *_OUTCOME_CONDITIONS,
        "accepted - firsts AS repeats",
    )


def feed_gaps(lines: DataFrame, min_seconds: int, backlog_seconds: int) -> DataFrame:
    """Find gaps between arrivals that are longer than ``min_seconds``.

    ``lines_after`` counts the lines received within ``backlog_seconds`` of the end of each gap.
    """
    slot_us = min_seconds * _MICROS_PER_SECOND
    backlog_us = backlog_seconds * _MICROS_PER_SECOND
    arrivals = lines.selectExpr("unix_micros(received_at) AS time")
    arrivals = arrivals.withColumn("slot", floor_to("time", slot_us))
    # No gap fits inside a slot, so only the first and last arrival of each slot matter.
    slots = arrivals.groupBy("slot").agg(
        expr("min(time) AS first"), expr("max(time) AS last")
    )
    gaps = stage(
        with_preceding_max(
            slots, [], "slot", "last", "previous", [slot_us * _BLOCK_SLOTS]
        )
        .filter(f"first - previous > {slot_us}")
        .selectExpr(
            "previous",
            "first",
            f"explode(sequence(slot, first + {backlog_us}, {slot_us})) AS slot",
        )
    )
    return (
        join_lookup(arrivals, gaps.frame, ["slot"], gaps.size)
        .groupBy("previous", "first")
        .agg(expr(f"count_if(time < first + {backlog_us}) AS lines_after"))
        .selectExpr(
            "timestamp_micros(previous) AS gap_start",
            "timestamp_micros(first) AS gap_end",
            "(first - previous) DIV 1000 AS gap_ms",
            "lines_after",
        )
    )
