"""Putting a recorded trace on a new clock for a replay.

The trace is one sequence in file order. It is cut into slices, so no task ever holds all of it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlens.functions.clock import SECOND_US, to_unix_micros
from faultlens.operators.events import drop_null_keys
from faultlens.operators.ordered import OrderedGroups, first_after
from faultlens.session import materialize

_JITTER_PRIME = 7_919


@dataclass(frozen=True)
class ReplayPacing:
    """How recorded gaps become pauses.

    A gap over ``cap_us`` becomes one to two seconds, and any other is multiplied by ``stretch``. The pause is
    then divided by ``rate``, so a rate below 1 slows the replay. With ``stretch=1`` short gaps keep their length.
    """

    rate: float = 1.0
    cap_us: int = 2 * SECOND_US
    stretch: int = 1_000

    def __post_init__(self) -> None:
        if not (self.rate > 0 and math.isfinite(self.rate)):
            raise ValueError(f"the replay rate must be positive, not {self.rate}")

    def is_capped(self, gap_us: Column) -> Column:
        return gap_us.isNotNull() & (gap_us > self.cap_us)

    def delay_us(self, gap_us: Column, seq: Column) -> Column:
        """The pause after an event, rounded down. Its jitter comes from ``seq``, so retried tasks agree."""
        choices = F.lit(SECOND_US + 1)
        jitter = SECOND_US + F.pmod(F.pmod(seq, choices) * _JITTER_PRIME, choices)
        pause = F.when(self.is_capped(gap_us), jitter).otherwise(
            F.greatest(gap_us, F.lit(0)) * self.stretch
        )
        slowdown = (1 / Fraction(self.rate)).limit_denominator(1_000_000)
        return _integer_divide(pause * slowdown.numerator, slowdown.denominator)


def with_event_delays(events: DataFrame, pacing: ReplayPacing) -> DataFrame:
    """Add to each event with a time the ``gap_us`` to the next, whether that is ``capped``, and its ``delay_us``."""
    timed, sequence = _measure_file_order(events)
    gap = F.col("next_us") - F.col("time_us")
    return sequence.annotate(timed, next_us=first_after("time_us")).select(
        *timed.columns,
        gap.alias("gap_us"),
        pacing.is_capped(gap).alias("capped"),
        pacing.delay_us(gap, F.col("seq")).alias("delay_us"),
    )


def retime(events: DataFrame, origin: datetime, pacing: ReplayPacing) -> DataFrame:
    """Replace ``time_us`` by ``time_ms``: ``origin`` plus the delays of all earlier events.

    The added ``slice_no`` rises with ``seq``, and each of its values lies in one partition. The events are read and
    shuffled once: each slice adds up its own delays, and one row per slice then gives the time at which it begins.
    """
    timed, sequence = _measure_file_order(events)
    sliced = sequence.spread(timed).select(
        *events.columns, F.zeroifnull(sequence.slice_column).alias("slice_no")
    )

    def with_elapsed(
        rows: DataFrame, name: str, order: WindowSpec, first_us: str, lasts_us: Column
    ) -> DataFrame:
        """Each row lasts for some time and then pauses, as the gap from its ``time_us`` to the next row says."""
        gaps = rows.withColumn(
            "_gap_us", F.lead(first_us).over(order) - F.col("time_us")
        )
        total = F.sum(lasts_us + pacing.delay_us(F.col("_gap_us"), F.col("seq")))
        earlier = total.over(order.rowsBetween(Window.unboundedPreceding, -1))
        return gaps.withColumn(name, F.coalesce(earlier, F.lit(0))).drop("_gap_us")

    in_slice = Window.partitionBy("slice_no").orderBy("seq")
    sliced = materialize(
        with_elapsed(sliced, "within_us", in_slice, "time_us", F.lit(0))
    )
    slices = sliced.groupBy("slice_no").agg(
        F.min_by("time_us", "seq").alias("first_us"),
        *(
            F.max_by(name, "seq").alias(name)
            for name in ("time_us", "within_us", "seq")
        ),
    )
    slices = with_elapsed(
        slices, "begins_us", Window.orderBy("slice_no"), "first_us", F.col("within_us")
    )
    placed = sliced.join(
        F.broadcast(slices.select("slice_no", "begins_us")), "slice_no"
    )
    time_ms = _integer_divide(
        F.col("begins_us") + F.col("within_us") + to_unix_micros(origin), 1_000
    )
    retimed = placed.withColumn("time_us", time_ms).select(*events.columns, "slice_no")
    return retimed.withColumnRenamed("time_us", "time_ms")


def _measure_file_order(events: DataFrame) -> tuple[DataFrame, OrderedGroups]:
    timed = drop_null_keys(events, ["time_us"])
    return timed, OrderedGroups.measure(timed, keys=[], order=["seq"])


def _integer_divide(value: Column, divisor: int) -> Column:
    """Integer division, which stays exact where a double would not."""
    return F.call_function("div", value, F.lit(divisor))
