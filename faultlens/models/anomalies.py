"""Anomaly detection for machines whose mix of failure types deviates from the fleet's."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.events import counts_by_failure_type
from faultlens.operators.events import drop_null_keys
from faultlens.session import materialize

_SHARE_TO_COUNT_COLUMN = {
    "fail_share": "fail_count",
    "evict_share": "evict_count",
    "kill_share": "kill_count",
}


def compute_anomaly_scores(
    task_events: DataFrame, min_events: int = 20, ridge: float = 1e-6
) -> DataFrame:
    """Score each machine by its squared Mahalanobis distance from the mean fail, evict and kill shares.

    Machines with fewer than ``min_events`` events are excluded. ``ridge`` is added to the diagonal to keep the
    3 x 3 covariance matrix invertible. Only that matrix and the mean are collected to the driver.
    """
    counts = (
        drop_null_keys(task_events).groupBy("machine_id").agg(*counts_by_failure_type())
    )
    shares = (
        (F.col(count) / F.col("total_events")).alias(share)
        for share, count in _SHARE_TO_COUNT_COLUMN.items()
    )
    eligible_counts = counts.filter(F.col("total_events") >= min_events)
    machines = materialize(
        eligible_counts.select("machine_id", "total_events", *shares)
    )

    means, covariance = machines.agg(
        F.array(
            *(F.coalesce(F.avg(share), F.lit(0.0)) for share in _SHARE_TO_COUNT_COLUMN)
        ),
        F.array(
            *(
                F.array(
                    *(
                        F.coalesce(F.covar_pop(x, y), F.lit(0.0))
                        for y in _SHARE_TO_COUNT_COLUMN
                    )
                )
                for x in _SHARE_TO_COUNT_COLUMN
            )
        ),
    ).first()
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            np.array(covariance) + ridge * np.eye(len(_SHARE_TO_COUNT_COLUMN))
        )
    )
    deviations = [
        F.col(share) - mean
        for share, mean in zip(_SHARE_TO_COUNT_COLUMN, means, strict=True)
    ]
    whitened = (
        sum(weight * dev for weight, dev in zip(row, deviations, strict=True))
        for row in whitening.tolist()
    )
    return machines.withColumn(
        "score", sum(component * component for component in whitened)
    )
