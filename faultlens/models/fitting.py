"""Shared model utilities: point-in-time features and regression models returned as Column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.clock import MINUTE_US, floor_to
from faultlens.operators.events import drop_null_keys
from faultlens.operators.lookup import lookup_join

_L2_PENALTY = 1e-3


def with_outcome_history(
    df: DataFrame,
    outcomes: DataFrame,
    keys: Sequence[str],
    value_col: str,
    is_revision: str | None = None,
) -> DataFrame:
    """For each key, add the count and ``value_col`` sum of its prior outcomes as ``<key>_count`` and ``<key>_sum``.

    An outcome is included from the minute after its ``time_us``, and null keys have no history. Outcomes are
    pre-aggregated, so the window processes one row per minute even for hot keys. ``df`` is scanned once per key.
    An outcome flagged in the ``is_revision`` column corrects an earlier one: it adds to the sum but not to the count.
    """
    minute = floor_to("time_us", MINUTE_US).alias("minute")
    is_counted = ~F.col(is_revision) if is_revision else F.isnotnull(value_col)
    observed = outcomes.select(
        *keys,
        minute,
        F.col(value_col).cast("double").alias("value"),
        is_counted.alias("counted"),
    )
    timeline = observed.unionByName(
        df.select(*keys, minute, F.lit(True).alias("asked")), allowMissingColumns=True
    )

    enriched = df.select("*", minute)
    for key in keys:
        history_window = (
            Window.partitionBy(key)
            .orderBy("minute")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = {
            f"{key}_count": F.sum("count").over(history_window),
            f"{key}_sum": F.sum("sum").over(history_window),
        }
        per_minute = drop_null_keys(timeline, [key]).groupBy(key, "minute")
        per_minute = per_minute.agg(
            F.count_if("counted").alias("count"),
            F.sum("value").alias("sum"),
            F.bool_or("asked").alias("asked"),
        )
        history = (
            per_minute.withColumns(totals)
            .filter("asked")
            .select(key, "minute", *totals)
        )
        enriched = lookup_join(enriched, history, [key, "minute"]).fillna(
            0, list(totals)
        )
    return enriched.drop("minute")


def smoothed_mean(key: str, prior: Column | float, prior_weight: float) -> Column:
    """Return a key's historical mean, smoothed towards ``prior`` with ``prior_weight`` pseudo-observations."""
    return (F.col(f"{key}_sum") + prior_weight * prior) / (
        F.col(f"{key}_count") + prior_weight
    )


def log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def fit_logistic(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the probability of ``label``, or a constant if either class is missing."""
    return predict_probability(
        fit_logistic_weights(train_df, label, features), features
    )


def fit_logistic_weights(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> list[float]:
    """Fit a logistic regression and return ``[intercept, *coefficients]`` so the model can be saved."""
    examples = _assemble_examples(train_df, label, features)
    count, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if positives in (0, count):
        return [math.log((positives + 1) / (count - positives + 1))] + [0.0] * len(
            features
        )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(examples)
    return [model.intercept, *map(float, model.coefficients)]


def predict_probability(weights: Sequence[float], features: Sequence[Column]) -> Column:
    """Return the predicted probability using weights from ``fit_logistic_weights``. Null features are treated as 0."""
    return 1 / (1 + F.exp(-_linear_predictor(weights[0], weights[1:], features)))


def fit_linear(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit least squares in one pass and return the prediction, or a constant with fewer than two distinct labels."""
    examples = _assemble_examples(train_df, label, features)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(examples)
    return _linear_predictor(model.intercept, model.coefficients, features)


def _null_to_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _assemble_examples(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    vector = array_to_vector(F.array(*map(_null_to_zero, features)))
    return df.select(label.cast("double").alias("label"), vector.alias("features"))


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (
        float(weight) * _null_to_zero(feature)
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(intercept))
