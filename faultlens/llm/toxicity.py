"""Toxicity classifier using character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each feature is an n-gram's frequency in the text times the log ratio of its frequencies in toxic and non-toxic
examples. A logistic regression is fitted on these features, with its weights regularized towards a single shared
weight, which corresponds to naive Bayes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.batches import (
    TextBatch,
    TokenizedBatch,
    sizes_to_offsets,
    count_pairs,
    limit_arrow_batch_size,
    offsets_to_segment_ids,
    concat_ranges,
    release_memory,
    make_text_udf,
    iter_text_slices,
)
from faultlens.llm.frames import store
from faultlens.llm.training import (
    FEATURE_SCHEMA,
    MAX_ENTRIES,
    SparseRows,
    collect_examples,
    sample_labelled_documents,
    minimise,
    sigmoid,
)

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_FEATURES = 1 << 17

_SHORTEST, _LONGEST = 3, 7
_BUCKET_BITS = 22
# Training expands every n-gram of every text, using over 100x the text's size in memory. Scoring uses 40x.
_TRAINING_SLICE_BYTES = 1 << 17
_SCORING_SLICE_BYTES = 1 << 19
_BUCKETS_PER_BATCH = 1 << 16
_COUNTING_TASKS = 6
# Ratios are soft-thresholded by this value plus their standard error. Weaker ratios only distinguish languages.
_MIN_RATIO = 0.7
_PENALTY, _SHARED_PENALTY = 1.0, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the selected n-gram buckets, with weights premultiplied by their log-count ratios."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic, without truncating long texts.

        The score depends only on the text, so identical texts score the same. Null and empty texts use only the bias.
        """
        return make_text_udf(self._score, "score double", _SCORING_SLICE_BYTES)(
            F.make_valid_utf8(text)
        )["score"]

    def _score(self, texts: TextBatch) -> dict:
        ngrams = _HashedNgrams(texts)
        weights = np.zeros(1 << _BUCKET_BITS, dtype=np.float32)
        weights[self.buckets] = self.weights
        word_scores = np.add.reduceat(
            weights.take(ngrams.buckets), ngrams.bounds[:-1], dtype=np.float64
        )
        return {"score": sigmoid(self.bias + ngrams.words.times(word_scores))}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Train a classifier on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the matching full texts in ``docs``.

    Spark counts the n-grams of up to ``max_examples`` documents, sampled by id hash. The ``max_features`` buckets with
    the strongest ratios are selected, and up to ``max_entries`` feature values are collected to fit the weights. Null
    labels are ignored, and an id with conflicting labels is treated as toxic. If either class has no examples, all
    texts get the same score.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = sample_labelled_documents(
        docs,
        labels.filter(F.col("toxic").cast("int").isin(0, 1)),
        "toxic",
        max_examples,
    )
    sample = store(
        sample.withColumn("text", F.make_valid_utf8("text")), "toxicity-examples"
    )
    count_buckets = partial(_count_bucket_frequencies, max_examples=max_examples)
    counts = sample.repartition(_COUNTING_TASKS).mapInArrow(
        count_buckets, "bucket int, other long, toxic long"
    )
    counts = counts.groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")
    )
    # Collect at most one row per bucket. Drop n-grams seen in only one example, since they do not generalize.
    counts = (
        counts.filter(F.col("other") + F.col("toxic") > 1).toArrow().sort_by("bucket")
    )
    ratios = _LogCountRatios(
        *(column.to_numpy() for column in counts.columns), max_features
    )

    features = make_text_udf(
        partial(_build_training_features, ratios), FEATURE_SCHEMA, _TRAINING_SLICE_BYTES
    )("text", "label")
    weights, bias = _fit_weights(
        *collect_examples(sample, features, max_entries), len(ratios.buckets)
    )
    return ToxicityModel(
        ratios.buckets, weights * ratios.of(ratios.other, ratios.toxic), bias
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns.

    A score equal to the threshold counts as toxic. Duplicate rows are kept or dropped together, and empty input
    returns an empty DataFrame.
    """
    return docs.filter(model.score("text") < threshold)


class _HashedNgrams:
    """Hashed character n-grams of each distinct space-padded word, and the weight of each word in each text.

    Weights use sublinear term frequency and length normalization, so repeats count less and long texts need more
    evidence than short ones.
    """

    def __init__(self, texts: TextBatch):
        words = TokenizedBatch(texts, lower=True)
        rows, word_ids, term_counts = count_pairs(
            offsets_to_segment_ids(words.bounds), words.codes
        )
        weights = np.sqrt(term_counts)
        length_norms = ((np.bincount(rows, weights, len(texts)) + 20) / 200) ** -0.8
        self.words = SparseRows(
            len(texts), rows, word_ids, weights * length_norms[rows]
        )

        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(words.vocabulary.cast(pa.string())), " ", ""
        )
        code_points = np.frombuffer(
            TextBatch(padded).data.decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(padded).to_numpy()
        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(code_points)
        )
        orders = np.arange(_SHORTEST, _LONGEST + 1)
        hashes = code_points
        buckets = np.zeros((len(code_points), len(orders)), dtype=np.int32)
        for order in range(2, _LONGEST + 1):
            hashes = hashes[:-1] * np.uint32(0x01000193) + code_points[order - 1 :]
            if order >= _SHORTEST:
                buckets[: len(hashes), order - _SHORTEST] = hashes * np.uint32(
                    0x9E3779B1
                ) >> (32 - _BUCKET_BITS)
        self.buckets = buckets[remaining_chars[:, None] >= orders]
        self.bounds = sizes_to_offsets(
            np.maximum(0, lengths[:, None] + 1 - orders).sum(axis=1)
        )

    def entries(self, selected_buckets: np.ndarray | None = None) -> SparseRows:
        """Return one sparse entry per n-gram of each text's words, optionally limited to ``selected_buckets``."""
        buckets = self.buckets
        offsets = self.bounds
        words = self.words
        if selected_buckets is not None:
            mask = np.isin(buckets, selected_buckets, kind="table")
            buckets = buckets[mask]
            offsets = sizes_to_offsets(mask)[offsets]
        sizes = np.diff(offsets)[words.columns]
        columns = buckets[concat_ranges(offsets[words.columns], sizes)]
        return SparseRows(
            words.n_rows,
            np.repeat(words.rows, sizes),
            columns,
            np.repeat(words.values, sizes),
        )


def _count_bucket_frequencies(
    batches: Iterator[pa.RecordBatch], max_examples: int = MAX_EXAMPLES
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's document frequency per class within one partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), dtype=np.min_scalar_type(max_examples))
    increment = counts.dtype.type(1)
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], _TRAINING_SLICE_BYTES):
            entries = _HashedNgrams(texts).entries()
            example_ids, buckets, _ = count_pairs(entries.rows, entries.columns)
            np.add.at(
                counts.ravel(),
                batch["label"][rows].to_numpy()[example_ids] << _BUCKET_BITS | buckets,
                increment,
            )
        release_memory()
    for start in range(0, 1 << _BUCKET_BITS, _BUCKETS_PER_BATCH):
        seen = start + np.flatnonzero(
            counts[:, start : start + _BUCKETS_PER_BATCH].any(axis=0)
        )
        yield pa.record_batch(
            [seen.astype(np.int32), *counts[:, seen].astype(np.int64)],
            ["bucket", "other", "toxic"],
        )


class _LogCountRatios:
    """Per-class counts of the most discriminative buckets, ranked by their strongest full or leave-one-out ratio."""

    def __init__(
        self,
        buckets: np.ndarray,
        non_toxic: np.ndarray,
        toxic: np.ndarray,
        max_features: int,
    ):
        self._share = (toxic.sum() + 1) / (toxic.sum() + non_toxic.sum() + 2)
        leave_one_out = [
            self.of(np.maximum(non_toxic - 1, 0), toxic),
            self.of(non_toxic, np.maximum(toxic - 1, 0)),
        ]
        magnitude = np.abs([self.of(non_toxic, toxic), *leave_one_out]).max(axis=0)
        selected = np.sort(
            np.argsort(-magnitude, kind="stable")[
                : min(max_features, np.count_nonzero(magnitude))
            ]
        )
        self.buckets = buckets[selected]
        self.other = non_toxic[selected]
        self.toxic = toxic[selected]

    def of(self, non_toxic: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Return the smoothed log-count ratio, soft-thresholded towards zero."""
        odds = (1 - self._share) / self._share
        non_toxic = non_toxic + max(odds, 1)
        toxic = toxic + max(1 / odds, 1)
        log_ratio = np.log(toxic / non_toxic * odds)
        std_error = ((non_toxic + toxic) * self._share * (1 - self._share)) ** -0.5
        return np.sign(log_ratio) * np.maximum(
            0, np.abs(log_ratio) - std_error - _MIN_RATIO
        )


def _build_training_features(
    ratios: _LogCountRatios, texts: TextBatch, labels: pa.Array
) -> dict:
    """Build features from leave-one-out ratios, excluding each example's own counts to avoid target leakage."""
    entries = _HashedNgrams(texts).entries(ratios.buckets)
    keys, key_indices = np.unique(
        entries.rows << _BUCKET_BITS | entries.columns, return_inverse=True
    )
    rows = keys >> _BUCKET_BITS
    columns = np.searchsorted(ratios.buckets, keys % (1 << _BUCKET_BITS))
    row_labels = labels.to_numpy()[rows]
    log_ratios = ratios.of(
        ratios.other[columns] - (1 - row_labels), ratios.toxic[columns] - row_labels
    )
    return SparseRows(
        len(texts), rows, columns, log_ratios * np.bincount(key_indices, entries.values)
    ).as_fields()


def _fit_weights(
    examples: SparseRows, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression where each weight is a shared weight plus an L2-regularized deviation."""
    shared_features = np.column_stack(
        [np.ones(examples.n_rows), examples.times(np.full(n_features, 0.1))]
    )
    penalties = np.concatenate([[_SHARED_PENALTY] * 2, np.full(n_features, _PENALTY)])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = shared_features @ params[:2] + examples.times(params[2:])
        errors = sigmoid(log_odds) - labels
        loss = (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + penalties @ params**2 / 2
        )
        gradient = np.concatenate(
            [errors @ shared_features, examples.transposed_times(errors, n_features)]
        )
        return loss, gradient + penalties * params

    params = minimise(objective, np.zeros(n_features + 2))
    return 0.1 * params[1] + params[2:], float(params[0])
