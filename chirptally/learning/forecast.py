"""One-step-ahead forecasts of each entity's mentions, using ridge regression on lagged counts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chirptally.operators.dictionary import EntityDictionary
from chirptally.operators.series import Timeline
from chirptally.plans.columns import with_column_once
from chirptally.plans.joins import broadcast_if_small
from chirptally.plans.staging import stage

# Gauss-Jordan elimination on an augmented matrix. The ridge penalty makes the system positive
# definite, so every pivot is nonzero and no row swaps are needed.
_SOLVE_EQUATIONS = """aggregate(
    sequence(0, size(equations) - 1),
    equations,
    (rows, p) -> transform(rows, (row, i) -> zip_with(
        row, rows[p], (x, y) -> IF(i = p, x / rows[p][p], x - row[p] * y / rows[p][p])
    )),
    rows -> transform(rows, row -> element_at(row, -1))
)"""


def forecast_mentions(
    counts: DataFrame,
    timeline: Timeline,
    dictionary: EntityDictionary,
    lags: int,
    held_out: int,
    penalty: float = 1.0,
) -> DataFrame:
    """Return the actual ``mentions`` and the ``forecast`` for each entity and held-out window.

    A forecast is an intercept plus a weighted sum of the previous ``lags`` windows. Each entity's
    model is fitted on all but the last ``held_out`` windows, with ``penalty`` as the L2
    regularization strength. The result is empty if there are no training windows.
    """
    test_start = max(timeline.length - held_out, 0)
    num_examples = test_start - lags
    lagged = stage(_with_lags(counts, lags, timeline.seconds)).frame
    training = lagged.filter(
        f"window_start >= {timeline.window_start(lags)} "
        f"AND window_start < {timeline.window_start(test_start)}"
    )
    models = _fit(training, lags, max(num_examples, 1), penalty)

    test_windows = timeline.windows(
        counts.sparkSession, test_start if num_examples > 0 else timeline.length
    )
    lag_terms = "".join(
        f" + weights[{lag - 1}] * lag_{lag}" for lag in range(1, lags + 1)
    )
    return (
        dictionary.for_each_entity(test_windows)
        .join(lagged, ["entity", "window_start"], "left")
        .fillna(0)
        .join(
            broadcast_if_small(models, dictionary.size * (lags + 1)), "entity", "left"
        )
        .selectExpr(
            "entity",
            "window_start",
            "lag_0 AS mentions",
            f"coalesce(constant{lag_terms}, 0D) AS forecast",
        )
    )


def _with_lags(counts: DataFrame, lags: int, window_seconds: int) -> DataFrame:
    """Return ``lag_k`` (mentions k windows ago) per entity and window, omitting all-zero rows."""
    shifted = counts.withColumn("lag", expr(f"explode(sequence(0, {lags}))"))
    target_window = expr(f"window_start + lag * {window_seconds} AS window_start")
    return shifted.groupBy("entity", target_window).agg(
        *(
            expr(f"sum(IF(lag = {lag}, mentions, 0)) AS lag_{lag}")
            for lag in range(lags + 1)
        )
    )


def _fit(
    training: DataFrame, lags: int, num_examples: int, penalty: float
) -> DataFrame:
    """Fit a ridge regression per entity, returning its intercept ``constant`` and lag ``weights``.

    Spark aggregates each series into exact sums and centred sums of products, so the all-zero
    rows can be omitted. This leaves one small system of normal equations per entity.
    """
    target, *features = (
        f"CAST(lag_{lag} AS DECIMAL(14, 0))" for lag in range(lags + 1)
    )

    def build_matrix_entry(row: str, column: str) -> str:
        a, b = sorted((row, column))
        centred = f"double({num_examples} * sum({a} * {b}) - sum({a}) * sum({b})) / {num_examples}"
        return f"{centred} + {penalty}D" if row == column else centred

    equations = _build_array_expr(
        _build_array_expr(build_matrix_entry(a, b) for b in [*features, target])
        for a in features
    )
    moments = training.groupBy("entity").agg(
        expr(f"double(sum({target})) / {num_examples} AS mean"),
        expr(
            f"{_build_array_expr(f'double(sum({feature})) / {num_examples}' for feature in features)} AS means"
        ),
        expr(f"{equations} AS equations"),
    )
    weights_dot_means = (
        "aggregate(zip_with(weights, means, (w, m) -> w * m), 0D, (sum, x) -> sum + x)"
    )
    solved = with_column_once(moments, "weights", expr(_SOLVE_EQUATIONS))
    return solved.selectExpr(
        "entity", "weights", f"mean - {weights_dot_means} AS constant"
    )


def _build_array_expr(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
