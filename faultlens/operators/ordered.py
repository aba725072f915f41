"""Skew-tolerant window functions that stay parallel when one group is very large.

A window sends each group to one Spark task, so the events of a crash-looping task or a globally ordered trace
would stall the job. ``OrderedGroups`` first estimates group sizes from a sample. If no group is hot, a plain
window is used. Otherwise large groups are range-partitioned into slices of roughly equal size. The window then
runs within each slice, and one summary row per slice propagates values across slice boundaries. The result is
the same either way; the sample only affects partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlens.session import materialize

HOT_GROUP_SETTING = "spark.faultlens.hotGroupRows"

_DEFAULT_HOT_GROUP_ROWS = 100_000
_SAMPLES_PER_HOT_GROUP = 100
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 4
# Limits the size of the collected sample and of the broadcast slice boundaries and summaries.
_MAX_SLICES = 32_768


@dataclass(frozen=True)
class WindowScan:
    """A window computation over the preceding or following rows, excluding the current row.

    ``scan`` evaluates it for a named column over a window. ``summarize`` aggregates a slice's values (given
    each row's sort key) into the single value other slices need. ``merge`` combines the result within a
    slice with the value propagated from other slices.
    """

    value: Column | str
    scan: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    descending: bool = False

    @property
    def column(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value

    def at(self, value: Column | str) -> WindowScan:
        """Return a copy of this scan with ``value`` as its input."""
        return replace(self, value=value)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column | str) -> WindowScan:
    """Build a scan for the last non-null value in the preceding rows."""
    return WindowScan(
        value,
        scan=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def first_after(value: Column | str) -> WindowScan:
    """Build a scan for the first non-null value in the following rows."""
    return WindowScan(
        value,
        scan=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summarize=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def _running_sum(value: Column | str, descending: bool) -> WindowScan:
    return WindowScan(
        value,
        scan=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        summarize=lambda column, _: F.sum(column),
        merge=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        descending=descending,
    )


def sum_before(value: Column | str) -> WindowScan:
    """Build a scan for the sum over the preceding rows; 0 if there are none."""
    return _running_sum(value, descending=False)


def sum_after(value: Column | str) -> WindowScan:
    """Build a scan for the sum over the following rows; 0 if there are none."""
    return _running_sum(value, descending=True)


def _greatest(value: Column | str, descending: bool) -> WindowScan:
    return WindowScan(
        value,
        scan=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summarize=lambda column, _: F.max(column),
        merge=F.greatest,
        descending=descending,
    )


def max_before(value: Column | str) -> WindowScan:
    """Build a scan for the maximum over the preceding rows."""
    return _greatest(value, descending=False)


def max_after(value: Column | str) -> WindowScan:
    """Build a scan for the maximum over the following rows."""
    return _greatest(value, descending=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Without keys, all rows form one group.

    If any group is hot, ``cuts`` has one row per large group with its sorted slice boundaries.
    ``slices`` is the approximate maximum number of slices.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    slices: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Sample ``df`` to detect skew and choose slice boundaries if needed.

        This reads the key and order columns, so pass the cheapest DataFrame distributed like the one to annotate.
        A group is hot if it exceeds both ``spark.faultlens.hotGroupRows`` and half the average shuffle
        partition size. ``order`` should be nearly unique, as rows with equal sort keys cannot be split.
        """
        groups = cls(tuple(keys), tuple(order))
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        skew_threshold = int(conf.get(HOT_GROUP_SETTING, str(_DEFAULT_HOT_GROUP_ROWS)))
        sort_keys = df.select(
            groups._group_hash().alias("_group"), F.struct(*order).alias("position")
        )
        if keys and skew_threshold:
            total, max_group_size = _estimate_sizes(
                sort_keys, min(1.0, _SAMPLES_PER_HOT_GROUP / skew_threshold)
            )
            if max_group_size <= max(skew_threshold, total / num_partitions / 2):
                return groups
        else:
            total = df.count()
        if skew_threshold:
            num_partitions = min(num_partitions, max(2, int(total // skew_threshold)))
        slices = min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
        return replace(
            groups,
            cuts=materialize(_choose_slice_boundaries(sort_keys, total, slices)),
            slices=slices,
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number as a helper column, so that multiple ``annotate`` calls share one shuffle.

        The key and order columns must not change afterwards.
        """
        return (
            df
            if self.cuts is None or self.slice_column in df.columns
            else self._with_slice(df)
        )

    def annotate(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per named scan, replacing any existing column with that name."""
        df = df.withColumns({name: spec.column for name, spec in scans.items()})
        if self.cuts is None:
            return df.withColumns(_build_scan_columns(scans, self.keys, self.order))

        sliced = self.spread(df)
        slice_key = (*self.keys, self.slice_column)
        partials = sliced.withColumns(_build_scan_columns(scans, slice_key, self.order))

        sort_key = F.struct(*self.order)
        summaries = (
            sliced.filter(F.isnotnull(self.slice_column))
            .groupBy(*slice_key)
            .agg(
                *(
                    spec.summarize(F.col(name), sort_key).alias(name)
                    for name, spec in scans.items()
                )
            )
        )
        carry_in = summaries.withColumns(
            _build_scan_columns(scans, self.keys, [self.slice_column])
        ).select(
            F.struct(*slice_key).alias("_slice_key"), F.struct(*scans).alias("_carried")
        )
        # Materialize so the query plan does not double with each call. Joining on a struct makes the keys null-safe.
        joined = partials.join(
            F.broadcast(materialize(carry_in)),
            F.struct(*slice_key) == F.col("_slice_key"),
            "left",
        )
        merged = {
            name: spec.merge(F.col(name), F.col("_carried")[name])
            for name, spec in scans.items()
        }
        return joined.withColumns(merged).select(*df.columns)

    def label_runs(
        self, df: DataFrame, name: str, label: str, start: str, end: str, max_gap: int
    ) -> DataFrame:
        """Sessionize rows into runs, adding column ``name`` with the ``label`` of each run's first row.

        A row continues a run if its ``start`` is at most ``max_gap`` after the maximum preceding ``end``.
        The sort order must be unique and ascend with ``start``.
        """
        with_max_end = self.annotate(self.spread(df), _reach=max_before(end))
        is_run_start = F.col("_reach").isNull() | (
            F.col(start) - F.col("_reach") > max_gap
        )
        start_label = F.when(is_run_start, F.col(label))
        labeled = self.annotate(with_max_end, _earlier_label=last_before(start_label))
        return labeled.select(
            *df.columns, F.coalesce(start_label, "_earlier_label").alias(name)
        )

    @property
    def slice_column(self) -> str:
        """Name of the column added by ``spread``. Its values ascend with ``order`` and are null in unsplit groups."""
        return "_".join(("_slice", *self.keys, "by", *self.order))

    def _group_hash(self) -> Column:
        """Return the join key for looking up slice boundaries. Groups whose hashes collide simply share boundaries.

        Without keys it is always 0, but not a literal, which Spark would not hash-join on.
        """
        return F.xxhash64(*self.keys) if self.keys else F.xxhash64(*self.order) % 1

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice number: the count of boundaries at or before each row, found by binary search.

        Rows in groups without boundaries get null.
        """
        joined = df.join(
            F.broadcast(self.cuts), self._group_hash() == F.col("_group"), "left"
        )
        joined = joined.withColumns(
            {"_position": F.struct(*self.order), "_passed": F.lit(0)}
        )
        for step in (1 << bit for bit in reversed(range(self.slices.bit_length()))):
            increment = f"IF(get(_cuts, _passed + {step - 1}) <= _position, {step}, 0)"
            joined = joined.withColumn("_passed", F.expr(f"_passed + {increment}"))
        slice_no = F.when(F.isnotnull("_cuts"), F.col("_passed"))
        # Use a generator so downstream filters cannot inline the search expression, which doubles in size each step.
        return joined.select(
            *df.columns, F.explode(F.array(slice_no)).alias(self.slice_column)
        )


def with_ordered_scans(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Check ``df`` for skew and add one column per scan. ``df`` should be cheap to read twice."""
    return OrderedGroups.measure(df, keys, order).annotate(df, **scans)


def _build_scan_columns(
    scans: dict[str, WindowScan], keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    base_window = Window.partitionBy(*keys)
    windows = {
        False: base_window.orderBy(*order),
        True: base_window.orderBy(*map(F.desc, order)),
    }
    return {
        name: spec.scan(name, windows[spec.descending]) for name, spec in scans.items()
    }


def _estimate_sizes(sort_keys: DataFrame, fraction: float) -> tuple[float, float]:
    """Estimate the total row count and the row count of the largest group."""
    group_sizes = (
        sort_keys.select("_group").sample(fraction, seed=1).groupBy("_group").count()
    )
    total, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    return (total or 0) / fraction, (max_group_size or 0) / fraction


def _choose_slice_boundaries(
    sort_keys: DataFrame, total: float, slices: int
) -> DataFrame:
    """Pick evenly spaced sort keys for each large group, from a sample whose size is capped regardless of ``total``."""
    sample_size = min(total, slices * _SAMPLES_PER_SLICE)
    stride = max(int(sample_size / slices), 1)
    sample = sort_keys.sample(sample_size / max(total, 1), seed=1)
    boundaries = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, index: (index + 1) % stride == 0,
    )
    return (
        sample.groupBy("_group")
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )
