"""Utilities for training linear text models on a bounded sample, using Spark for sampling and feature extraction."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.batches import lists, offsets_to_segment_ids
from faultlens.llm.frames import store

# Maximum number of non-zero feature values collected to the driver per fit, at eight bytes each.
MAX_ENTRIES = 4_000_000
FEATURE_SCHEMA = "columns array<int>, values array<float>"

_LBFGS_HISTORY_SIZE = 8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format, with entries sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )

    def as_fields(self) -> dict[str, pa.Array]:
        """Return the rows as Arrow arrays matching ``FEATURE_SCHEMA``."""
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        return {
            "columns": lists(offsets, self.columns.astype(np.int32)),
            "values": lists(offsets, self.values.astype(np.float32)),
        }


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by lowest hash, returning ``text``, ``label`` and the hash ``draw``.

    Labels with a null id or value are ignored. Ids are deduplicated by taking the maximum label and maximum text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("draw", "label").agg(F.max("text").alias("text"))


def collect_examples(
    sample: DataFrame, features: Column, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver in ``draw`` order, up to ``max_entries`` non-zero values in total."""
    examples = store(
        sample.select("draw", "label", features.alias("f")).select(
            "draw", "label", "f.*"
        ),
        "features",
    )
    sizes = (
        examples.select("draw", F.size("columns").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    n_within_limit = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_entries, side="right"
    )
    if n_within_limit < len(sizes):
        examples = examples.filter(
            F.col("draw") < sizes["draw"][n_within_limit].as_py()
        )
    table = examples.toArrow().sort_by("draw")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = offsets_to_segment_ids(columns.offsets.to_numpy())
    matrix = SparseRows(
        len(table), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return matrix, table["label"].to_numpy()


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    iterations: int = 100,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` must return the loss and its gradient."""
    x, (loss, gradient), history = x0, objective(x0), []
    for _ in range(iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        slope = gradient @ direction
        if -slope < 1e-7 * max(1.0, loss):
            break
        while (
            not (trial := objective(x + step_size * direction))[0]
            <= loss + 1e-4 * step_size * slope
        ):
            step_size /= 2
            if step_size < 1e-12:
                return x
        delta_x = step_size * direction
        delta_grad = trial[1] - gradient
        if delta_x @ delta_grad > 0:
            history = [*history[1 - _LBFGS_HISTORY_SIZE :], (delta_x, delta_grad)]
        x, (loss, gradient) = x + delta_x, trial
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        result += (alpha - delta_grad @ result / (delta_x @ delta_grad)) * delta_x
    return result
