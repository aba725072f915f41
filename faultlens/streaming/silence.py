"""Alert on machines that have stopped reporting, which failure rates cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import HOUR_US, SECOND_US, floor_to
from faultlens.operators.lines import parse_messages
from faultlens.session import materialize
from faultlens.sinks.table import TableSpec
from faultlens.sources.topic import Topic
from faultlens.streaming.runner import EVERY_SECOND, Batch, RunReport, run_batches

SILENCE_ALERTS = TableSpec(
    "machine_id bigint, last_heard_ts timestamp, heard_again_ts timestamp, raised_hour timestamp",
    key=("machine_id", "last_heard_ts"),
    self_compacting=True,
)
# Each machine's last-seen time and the hour its alert was raised, if any. Messages with a null machine ID also
# get a row, because they still advance the current time.
LAST_SEEN = TableSpec(
    "machine_id bigint, last_us bigint, raised_hour timestamp",
    key=("machine_id",),
    self_compacting=True,
)


def run_silence_alerts(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = EVERY_SECOND,
    silence_s: int = 1_800,
) -> RunReport:
    """Maintain a ``SILENCE_ALERTS`` table of machines with no messages for more than ``silence_s`` seconds.

    Only arrival times are used, with the latest serving as the current time, so a replay raises the same alerts.
    Setting ``heard_again_ts`` resolves an alert. State holds one row per machine.

    A lagging partition can deliver out-of-order timestamps. These resolve an alert even if they show it was a false
    positive, and are ignored if the machine has a later last-seen time.
    """
    alerts_table = SILENCE_ALERTS.at(spark, target)
    last_seen_table = LAST_SEEN.at(spark, f"{target}/last_heard")
    silence_us = silence_s * SECOND_US
    last_us = F.col("last_us")
    next_us = F.col("next_us")

    def update_alerts(batch: Batch) -> bool:
        if batch.label in last_seen_table.labels():
            return False
        intervals = materialize(
            _build_activity_intervals(batch.rows, last_seen_table.read(), silence_us)
        )
        now_us = intervals.agg(F.max(last_us)).first()[0] or 0
        is_silent = F.isnotnull("machine_id") & (
            F.coalesce(next_us, F.lit(now_us)) - last_us > silence_us
        )
        raised_hour = F.coalesce(
            "raised_hour",
            F.when(is_silent, F.timestamp_micros(F.lit(now_us - now_us % HOUR_US))),
        )
        is_changed = (
            F.col("is_new") | next_us.isNotNull() | is_silent & F.isnull("raised_hour")
        )
        changes = intervals.filter(is_changed).withColumn("raised_hour", raised_hour)

        ts_columns = (
            F.timestamp_micros(last_us).alias("last_heard_ts"),
            F.timestamp_micros(next_us).alias("heard_again_ts"),
        )
        alerts_table.append(
            changes.filter(F.isnotnull("raised_hour")).select(
                "machine_id", *ts_columns, "raised_hour"
            ),
            batch.label,
        )
        return last_seen_table.append(
            changes.filter(next_us.isNull()).select(
                "machine_id", last_us, "raised_hour"
            ),
            batch.label,
        )

    messages = parse_messages(topic.stream(spark), ["machine_id"])
    arrivals = messages.select(
        "machine_id", F.unix_micros("broker_ts").alias("last_us")
    )
    return run_batches(arrivals, update_alerts, checkpoint, trigger)


def _build_activity_intervals(
    arrivals: DataFrame, last_seen: DataFrame, silence_us: int
) -> DataFrame:
    """Pair each machine's last-seen time and its last arrival per later ``silence_us`` bucket with the next arrival."""
    buckets = arrivals.groupBy(
        "machine_id", floor_to("last_us", silence_us).alias("period")
    ).agg(
        F.min("last_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.lit(True).alias("is_new"),
    )
    machine_window = Window.partitionBy("machine_id")
    first_us = F.col("first_us")
    last_us = F.col("last_us")
    activity = buckets.unionByName(last_seen, allowMissingColumns=True)
    activity = activity.withColumn(
        "stored_us", F.max(F.when(F.isnull("is_new"), last_us)).over(machine_window)
    )
    current_activity = activity.filter(
        F.isnull("is_new") | F.isnull("stored_us") | (last_us > F.col("stored_us"))
    )
    resumed_us = F.when(first_us <= F.col("stored_us"), last_us).otherwise(first_us)
    return current_activity.withColumn(
        "next_us", F.lead(resumed_us).over(machine_window.orderBy(last_us))
    )
