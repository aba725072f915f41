"""Forecast each machine's task failures one period ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US, floor_to
from faultlens.functions.events import failure_totals
from faultlens.models.fitting import fit_linear
from faultlens.operators.events import filter_placed_events
from faultlens.session import materialize

_PERIOD_COLUMN = "period_start_us"
_LOOKBACK_PERIODS = (1, 3, 12)


def machine_failure_forecast(
    task_events: DataFrame, cutoff_us: int, period_us: int = 10 * MINUTE_US
) -> DataFrame:
    """Return actual ``failures`` and a ``forecast`` per period from ``cutoff_us`` on, for machines seen before it.

    A linear model of ln(1 + failures) is trained on the periods before the cutoff. Its features use only the machine's
    failure and event counts from preceding periods. The windows process one row per machine and period.
    """
    grouped = filter_placed_events(task_events).groupBy(
        "machine_id", floor_to("time_us", period_us).alias(_PERIOD_COLUMN)
    )
    series = _fill_missing_periods(
        materialize(grouped.agg(*failure_totals())), cutoff_us, period_us
    )

    def rolling_mean_log(count_col: str, window_start: int) -> Column:
        history_window = (
            Window.partitionBy("machine_id")
            .orderBy(_PERIOD_COLUMN)
            .rowsBetween(window_start, -1)
        )
        return F.avg(F.log1p(count_col)).over(history_window)

    window_starts = [
        *(-periods for periods in _LOOKBACK_PERIODS),
        Window.unboundedPreceding,
    ]
    features = {
        f"{count_col}_{index}": rolling_mean_log(count_col, window_start)
        for count_col in ("total_fail_count", "total_events")
        for index, window_start in enumerate(window_starts)
    }
    examples = materialize(series.withColumns(features))
    train_df = examples.filter(F.col(_PERIOD_COLUMN) + period_us <= cutoff_us).dropna()
    log_forecast = fit_linear(
        train_df, F.log1p("total_fail_count"), [F.col(name) for name in features]
    )
    return examples.filter(F.col(_PERIOD_COLUMN) >= cutoff_us).select(
        "machine_id",
        _PERIOD_COLUMN,
        F.col("total_fail_count").alias("failures"),
        F.expm1(F.greatest(log_forecast, F.lit(0.0))).alias("forecast"),
    )


def _fill_missing_periods(
    counts: DataFrame, cutoff_us: int, period_us: int
) -> DataFrame:
    """Zero-fill counts for each machine seen before the cutoff, from its first period to the end of the trace."""
    last_period = counts.agg(F.max(_PERIOD_COLUMN)).scalar()
    machines = (
        counts.groupBy("machine_id")
        .agg(F.min(_PERIOD_COLUMN).alias("first"))
        .filter(F.col("first") < cutoff_us)
    )
    periods = machines.withColumn("last", last_period).select(
        "machine_id",
        F.explode(F.sequence("first", "last", F.lit(period_us))).alias(_PERIOD_COLUMN),
    )
    return periods.join(counts, periods.columns, "left").fillna(
        0, ["total_events", "total_fail_count"]
    )
