"""Tests for the toxicity and quality classifiers on held-out text. All toxic and low-quality text is synthetic."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultlens.llm.quality_classifier import fit_ordinal
from faultlens.llm.toxicity import (
    _count_bucket_frequencies,
    drop_toxic_documents,
    fit_toxicity,
)
from faultlens.llm.training import collect_examples, sample_labelled_documents
from tests.llm.corpus import documents, generate_text, table, with_edge_case_rows
from tests.rows import values


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40)} grobnax {generate_text(-seed, 40)} zwarfish"


def make_graded_text(seed: int) -> str:
    """Generate text with quality grade ``seed % 4``. Lower grades have more corrupted words."""
    return generate_text(seed, 90).replace(" ", "$$ ", 25 * (3 - seed % 4))


def test_toxicity_model_detects_toxic_subwords_at_any_position(spark):
    rows = with_edge_case_rows(
        [
            make_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 80)
            for seed in range(200)
        ]
    )
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(200)),
        (200, 0),
        (201, None),
        (None, 1),
        (0, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows, "label", "draw"),
        table(spark, "doc_id long, toxic int", labels),
    )

    clean_rows = with_edge_case_rows(
        [generate_text(seed, 80) for seed in range(300, 330)]
    )
    toxic_texts = [
        make_toxic_text(401),
        f"{generate_text(402, 60)} GROBNAXES, unzwarfish!",
        f"{generate_text(403, 400)} {make_toxic_text(404)}" * 3,
    ]
    docs = documents(spark, [*clean_rows, *enumerate(toxic_texts)], "score")
    assert values(drop_toxic_documents(docs, model)) == values(
        documents(spark, clean_rows, "score")
    )
    scores = values(
        docs.select(F.coalesce("text", F.lit("")), model.score("text")).distinct()
    )
    assert len(scores) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 0), (1, 0)], 0.0)],
    ids=["no labels", "one class"],
)
def test_toxicity_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, enumerate(["same words", "same words again", None]))
    model = fit_toxicity(docs, table(spark, "doc_id long, toxic int", labels))
    assert values(docs.select(model.score()).distinct()) == [
        (pytest.approx(score, abs=0.05),)
    ]
    assert values(drop_toxic_documents(documents(spark, []), model)) == []


def test_bucket_counting_bounds_memory_and_output_batch_size():
    examples = pa.record_batch(
        {
            "text": [make_toxic_text(seed) for seed in range(3_000)],
            "label": [0, 1, 1] * 1_000,
        }
    )
    tracemalloc.start()
    try:
        batches = list(_count_bucket_frequencies(iter([examples])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    counts = pa.Table.from_batches(batches)
    assert [counts[name].to_numpy().max() for name in ("other", "toxic")] == [
        1_000,
        2_000,
    ]
    assert peak_bytes < 48 << 20
    assert max(map(len, batches)) < len(counts) / 10


def test_predicts_held_out_grades_with_monotonic_tail_probabilities(spark):
    rows = with_edge_case_rows([make_graded_text(seed) for seed in range(400)])
    ratings = [
        *((seed, seed % 4) for seed in range(400)),
        (400, None),
        (None, 1),
        (401, 9),
        (3, 0),
    ]
    model = fit_ordinal(
        documents(spark, rows, "grade"),
        table(spark, "doc_id long, grade int", ratings),
        n_grades=4,
    )
    assert (np.diff(model.thresholds) > 0).all()

    held_out = documents(
        spark,
        with_edge_case_rows([make_graded_text(seed) for seed in range(1_000, 1_040)]),
        "score",
        "expected_grade",
    )
    columns = ("doc_id", "text", "expected_grade", "tail_probability")
    predictions = [
        values(model.grade(held_out, min_grade), *columns) for min_grade in (1, 2, 3)
    ]
    for (doc_id, text, expected_grade, tail_1), (*_, tail_2), (*_, tail_3) in zip(
        *predictions, strict=True
    ):
        assert 1 >= tail_1 > tail_2 > tail_3 >= 0
        assert expected_grade == pytest.approx(tail_1 + tail_2 + tail_3)
        if doc_id is not None and text == make_graded_text(1_000 + doc_id):
            assert round(expected_grade) == doc_id % 4
    assert values(model.grade(held_out).select("score").distinct()) == [("mine",)]


def test_grade_distribution_is_uniform_without_ratings(spark):
    model = fit_ordinal(
        documents(spark, []), table(spark, "doc_id long, grade int", []), n_grades=3
    )
    (row,) = values(
        model.grade(documents(spark, [(1, "text")])),
        "expected_grade",
        "tail_probability",
    )
    assert row == pytest.approx((1, 2 / 3), abs=1e-3)
    assert values(model.grade(documents(spark, []))) == []


def test_training_sample_respects_row_and_entry_limits(spark):
    labels = table(
        spark, "doc_id long, toxic int", ((doc_id, 1) for doc_id in range(500))
    )
    sample = sample_labelled_documents(
        documents(spark, [(doc_id, "text") for doc_id in range(50)] * 2),
        labels,
        "toxic",
        20,
    )
    features = F.struct(
        F.lit([1, 2, 3]).alias("columns"), F.lit([1.0] * 3).alias("values")
    )
    assert sample.count() == 20
    assert collect_examples(sample, features, max_entries=31)[0].n_rows == 10
