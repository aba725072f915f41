"""Tests that sliced windows and temporal joins match a Python reference and that hot groups are split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from faultlens.operators import ordered
from faultlens.operators.lookup import lookup_join
from faultlens.operators.ordered import (
    HOT_GROUP_SETTING,
    OrderedGroups,
    with_ordered_scans,
)
from faultlens.operators.temporal import timeline_join, trailing_max
from tests.rows import values

SCHEMA = "seq long, key string, time_us long, value long"


def random_rows(seed: int, count: int = 300) -> list[tuple]:
    """Generate skewed rows with hot, null, empty and rare keys, tied timestamps, and mostly null values."""
    rng = random.Random(seed)
    keys = [*["hot"] * 30, None, None, "", '"quoted"\\', *map(str, range(20))]
    return [
        (
            seq,
            rng.choice(keys),
            rng.randrange(-20, 80),
            rng.choice([None, None, rng.randrange(-9, 10)]),
        )
        for seq in range(count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [0, 1, 300])
def test_ordered_scans_match_reference(either_spark, keys, count):
    rows = random_rows(1, count)
    scan_names = (
        "last_before",
        "first_after",
        "sum_before",
        "sum_after",
        "max_before",
        "max_after",
    )
    result_df = with_ordered_scans(
        either_spark.createDataFrame(rows, SCHEMA),
        keys,
        ["time_us", "seq"],
        **{name: getattr(ordered, name)("value") for name in scan_names},
    )

    expected = []
    for seq, key, time, _ in rows:
        group = sorted(
            (t, s, v) for s, k, t, v in rows if v is not None and (k == key or not keys)
        )
        before = [v for t, s, v in group if (t, s) < (time, seq)]
        after = [v for t, s, v in group if (t, s) > (time, seq)]
        nearest = (before[-1] if before else None, after[0] if after else None)
        expected.append(
            (
                seq,
                *nearest,
                sum(before),
                sum(after),
                max(before, default=None),
                max(after, default=None),
            )
        )
    assert values(result_df, "seq", *scan_names) == expected


def test_label_runs_splits_when_gap_from_running_max_end_exceeds_limit(either_spark):
    intervals = [
        (0, 1),
        (3, 50),
        (10, 11),
        (52, 52),
        (55, 56),
        *((time, time) for time in range(100, 200, 2)),
    ]
    df = either_spark.createDataFrame(intervals, "start long, end long")
    labelled_df = OrderedGroups.measure(df, [], ["start"]).label_runs(
        df, "run", "start", "start", "end", max_gap=2
    )
    assert values(labelled_df.groupBy("run").count()) == [(0, 4), (55, 1), (100, 50)]


@pytest.mark.parametrize("time", ["id", "0"], ids=["spread in time", "all at one time"])
def test_hot_group_is_split_across_partitions(spark, time):
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "1000")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(60_000).selectExpr(
        "id AS seq", "IF(id % 3 = 0, -1, id % 1000) AS key", f"{time} AS time_us"
    )

    numbered_df = with_ordered_scans(
        df, ["key"], ["time_us", "seq"], place=ordered.sum_before(F.lit(1))
    )
    hot_rows = values(
        numbered_df.withColumn("task", F.spark_partition_id()).filter("key = -1"),
        "seq",
        "place",
        "task",
    )

    assert [position for _, position, _ in hot_rows] == list(range(20_000))
    assert len({partition_id for *_, partition_id in hot_rows}) >= 8


def test_unskewed_groups_use_unsliced_window(spark):
    df = spark.range(50_000).selectExpr("id AS seq", "id % 100 AS key")
    assert OrderedGroups.measure(df, ["key"], ["seq"]).cuts is None


@pytest.mark.parametrize("others_first", [True, False])
def test_timeline_join_matches_reference(either_spark, others_first):
    left, right = random_rows(2), random_rows(3)
    joined_df = timeline_join(
        *(either_spark.createDataFrame(side, SCHEMA) for side in (left, right)),
        ["key"],
        others_first=others_first,
        latest=ordered.last_before("value"),
        total=ordered.sum_before("value"),
    )

    expected = []
    for seq, key, time, left_value in left:
        preceding = sorted(
            (t, s, v)
            for s, k, t, v in right
            if k == key and v is not None and t < time + others_first
        )
        expected.append(
            (
                seq,
                left_value,
                preceding[-1][2] if preceding else None,
                sum(v for *_, v in preceding),
            )
        )
    assert values(joined_df, "seq", "value", "latest", "total") == expected


@pytest.mark.parametrize("span", [1, 7])
def test_trailing_max_matches_reference(either_spark, span):
    rows, samples = random_rows(4), random_rows(5)
    input_dfs = (either_spark.createDataFrame(side, SCHEMA) for side in (rows, samples))

    def compute_expected_max(key, time):
        return max(
            (
                v
                for _, k, t, v in samples
                if k == key and v is not None and 0 <= time - t <= span
            ),
            default=None,
        )

    result_df = trailing_max(*input_dfs, ["key"], "value", span, "peak")
    assert values(result_df, "seq", "peak") == [
        (seq, compute_expected_max(key, time)) for seq, key, time, _ in rows
    ]


def test_lookup_join_broadcasts_only_within_size_threshold(spark, spark_at_scale):
    for session, is_broadcast in ((spark, True), (spark_at_scale, False)):
        joined_df = lookup_join(
            session.range(3),
            session.range(2).selectExpr("id", "string(id) AS name"),
            ["id"],
        )
        assert values(joined_df) == [(0, "0"), (1, "1"), (2, None)]
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
