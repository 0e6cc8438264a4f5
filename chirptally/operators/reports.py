"""The mention and hashtag report tables, built from per-window counts.

A report covers a profile-defined number of consecutive windows, called *cycles*. Report periods
are contiguous and aligned to ``origin``, in epoch seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, posexplode

from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.hashtags import sum_window_counts
from chirptally.profiles import Profile

HASHTAG_REPORT_SCHEMA = (
    "report_start BIGINT, hashtag STRING, count BIGINT, windows BIGINT"
)


def cumulative_column_names(profile: Profile) -> list[str]:
    """Return the mention report's cumulative column names, one per cycle."""
    return [f"cum_{cycle}" for cycle in range(1, profile.cycles + 1)]


def mention_report_schema(profile: Profile) -> str:
    """Return the DDL schema of :func:`mention_report`."""
    cycle_fields = ", ".join(
        f"{name} BIGINT" for name in cumulative_column_names(profile)
    )
    return f"report_start BIGINT, entity STRING, {cycle_fields}"


def mention_report(
    counts: DataFrame,
    active_windows: DataFrame,
    dictionary: EntityDictionary,
    profile: Profile,
    origin: int = 0,
) -> DataFrame:
    """Return cumulative mentions by entity and cycle, for each report with an active window."""
    reports = active_windows.select(report_start(profile, origin)).distinct()
    zero_counts = dictionary.for_each_entity(reports).selectExpr(
        "report_start", "entity", "report_start AS window_start", "0L AS mentions"
    )
    observed = counts.select(
        report_start(profile, origin), "entity", "window_start", "mentions"
    )
    by_entity = observed.unionByName(zero_counts).groupBy("report_start", "entity")
    return by_entity.agg(*cumulative_sums("mentions", profile))


def cumulative_sums(value_col: str, profile: Profile) -> list[Column]:
    """Build one aggregate per cycle, summing ``value_col`` up to and including that cycle."""
    cycle_index = f"(window_start - report_start) DIV {profile.window_seconds}"
    return [
        expr(f"sum(IF({cycle_index} <= {index}, {value_col}, 0)) AS {name}")
        for index, name in enumerate(cumulative_column_names(profile))
    ]


def hashtag_report(counts: DataFrame, profile: Profile, origin: int = 0) -> DataFrame:
    """Return each hashtag's total per report, counting every window once."""
    return sum_window_counts(counts, report_start(profile, origin))


def compute_report_totals(
    mentions: DataFrame, hashtags: DataFrame, profile: Profile
) -> DataFrame:
    """Return the totals of both report tables as ``(kind, report_start, name, total)`` rows."""
    last_cycle_col = cumulative_column_names(profile)[-1]
    return mentions.selectExpr(
        "'mention' AS kind",
        "report_start",
        "entity AS name",
        f"{last_cycle_col} AS total",
    ).union(hashtags.selectExpr("'hashtag'", "report_start", "hashtag", "count"))


def build_progress_frames(report: DataFrame, profile: Profile) -> DataFrame:
    """Expand the mention report into one chart frame per cycle: frame k has cycles 1 to k."""
    series = report.select(
        "report_start",
        "entity",
        posexplode(array(*cumulative_column_names(profile))).alias(
            "offset", "cumulative"
        ),
    )
    return series.selectExpr(
        "report_start",
        "entity",
        f"explode(sequence(offset + 1L, {profile.cycles}L)) AS frame",
        "offset + 1L AS cycle",
        "cumulative",
    )


def report_start(profile: Profile, origin: int) -> Column:
    """Return the start of the report period that contains ``window_start``."""
    offset_expr = f"pmod(window_start - {origin}L, {profile.report_seconds})"
    return expr(f"window_start - {offset_expr} AS report_start")
