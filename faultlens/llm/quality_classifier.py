"""A quality classifier for graded ratings: cumulative-link (proportional odds) regression on hashed text.

One weight vector turns a text into a score, and ordered thresholds cut that scale into grades::

    P(grade >= k) = sigmoid(score - threshold[k])

The grades therefore share all their evidence, and the probabilities of a text can never contradict each other.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.batches import (
    TextBatch,
    TokenizedBatch,
    count_pairs,
    offsets_to_segment_ids,
    mix64,
    make_text_udf,
)
from faultlens.llm.frames import get_unused_column_name, with_expensive_column
from faultlens.llm.training import (
    FEATURE_SCHEMA,
    MAX_ENTRIES,
    SparseRows,
    collect_examples,
    sample_labelled_documents,
    minimise,
    sigmoid,
)

MAX_EXAMPLES = 10_000

_HASH_BITS = 17
_SLICE_BYTES = 2 << 20
_L2_PENALTY = 0.5
# Word shapes map lowercase letters, uppercase letters, digits and non-ASCII bytes to one symbol per class.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"\x80" * 128,
)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model. ``thresholds[k - 1]`` separates grade ``k`` from lower grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, docs: DataFrame, at_least: int = 1) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, the probability of a grade of ``at_least`` or higher.

        Existing columns with these names are overwritten. Results depend only on the full text, so identical texts
        get identical results. A null or empty text has a score of zero, and empty input returns an empty result.
        """
        if not 1 <= at_least <= len(self.thresholds):
            raise ValueError(
                f"at_least must be a grade from 1 to {len(self.thresholds)}"
            )
        score_col = get_unused_column_name(docs, "score")
        score_udf = make_text_udf(self._score, "score double", _SLICE_BYTES)
        tail_probs = [
            1 / (1 + F.exp(threshold - F.col(score_col)))
            for threshold in self.thresholds.tolist()
        ]
        grade_cols = {
            "expected_grade": sum(tail_probs[1:], tail_probs[0]),
            "tail_probability": tail_probs[at_least - 1],
        }
        return (
            with_expensive_column(docs, score_col, score_udf("text")["score"])
            .withColumns(grade_cols)
            .drop(score_col)
        )

    def _score(self, texts: TextBatch) -> dict:
        return {"score": _extract_features(texts).times(self.weights)}


def fit_ordinal(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> OrdinalModel:
    """Fit a model on ``ratings`` (``doc_id``, ``grade`` from 0 to ``n_grades - 1``) and the full texts of ``docs``.

    Training samples at most ``max_examples`` ids by hash and collects at most ``max_entries`` feature values.
    Null and out-of-range ratings are ignored, and an id with multiple ratings uses the highest. A grade with no
    examples gets a small nonzero probability; with no ratings at all, every grade is equally likely for every text.
    """
    if n_grades < 2:
        raise ValueError("ratings need at least two grades")
    sample = sample_labelled_documents(
        docs,
        ratings.filter(F.col("grade").between(0, n_grades - 1)),
        "grade",
        max_examples,
    )
    features = make_text_udf(
        lambda texts: _extract_features(texts).as_fields(), FEATURE_SCHEMA, _SLICE_BYTES
    )("text")
    examples, grades = collect_examples(sample, features, max_entries)
    # Add one empty example per grade to keep every threshold finite.
    examples = SparseRows(
        examples.n_rows + n_grades, examples.rows, examples.columns, examples.values
    )
    grades = np.concatenate([grades, np.arange(n_grades)])
    n_thresholds = n_grades - 1
    inner_counts = np.bincount(grades)[1:-1]

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weights, thresholds and gaps between thresholds.

        The first threshold is unconstrained and the gaps are parameterised in log space, so thresholds stay ordered.
        """
        gaps = np.exp(params[1:n_thresholds])
        return params[n_thresholds:], np.cumsum([params[0], *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)), whose logarithm is numerically stable.
        weights, thresholds, gaps = unpack_params(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = examples.times(weights)
        lower_logits = edges[grades] - scores
        upper_logits = scores - edges[grades + 1]
        loss = np.logaddexp(
            0, [lower_logits, upper_logits]
        ).sum() - inner_counts @ np.log(-np.expm1(-gaps))

        lower_grad = sigmoid(lower_logits)
        upper_grad = sigmoid(upper_logits)
        threshold_grad = (
            np.bincount(grades, lower_grad)[1:] - np.bincount(grades, upper_grad)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        increment_grad[1:] = (increment_grad[1:] - inner_counts / np.expm1(gaps)) * gaps
        weight_grad = (
            examples.transposed_times(upper_grad - lower_grad, len(weights))
            + _L2_PENALTY * weights
        )
        return loss + _L2_PENALTY * weights @ weights / 2, np.concatenate(
            [increment_grad, weight_grad]
        )

    weights, thresholds, _ = unpack_params(
        minimise(objective, np.zeros(n_thresholds + (1 << _HASH_BITS)), iterations=60)
    )
    return OrdinalModel(weights.astype(np.float32), thresholds)


def _extract_features(texts: TextBatch) -> SparseRows:
    """Return square-root relative frequencies of hashed words, word shapes, shape bigrams and repetition flags."""
    words = TokenizedBatch(texts, lower=True)
    char_classes = np.frombuffer(texts.data.translate(_WORD_SHAPE_TABLE), np.uint8)
    word_shapes = (
        char_classes[words.starts].astype(np.int64) << 8 | char_classes[words.ends - 1]
    )
    is_repeated = np.zeros(len(words), dtype=np.int64)
    is_repeated[words.repeats(3)[1]] = 1
    feature_hashes = [
        words.hashes(),
        mix64(word_shapes << 8 | np.minimum(words.ends - words.starts, 16)),
        words.window_hashes(mix64(word_shapes), 2),
        mix64(is_repeated - 2),
    ]
    columns = (np.concatenate(feature_hashes) >> np.uint64(64 - _HASH_BITS)).astype(
        np.int64
    )
    rows, columns, counts = count_pairs(
        np.tile(offsets_to_segment_ids(words.bounds), len(feature_hashes)), columns
    )
    return SparseRows(len(texts), rows, columns, np.sqrt(counts / words.counts[rows]))
