"""Test text signals against a pure Python reference, and the label model against known rule accuracies."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlens.llm.quality_rules import fit_label_model, with_text_signals
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.rows import values

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_cover_full_text_without_crossing_document_boundaries(spark):
    texts = [
        "a b c",
        "a b c",
        "a a a a",
        "a b c x A b c a b\nc <#> 5%",
        "l\nl\nl \nl",
        f"{generate_text(1, 9)}\n" * 3,
    ]
    rows = with_edge_case_rows(texts)
    signals = with_text_signals(documents(spark, rows, "n_words", "fields").coalesce(1))
    actual = values(
        signals,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "fields",
    )
    assert actual == sort_rows(
        (doc_id, *counts(text or ""), "mine") for doc_id, text in rows
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_veto_and_majority_vote(
    spark,
):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.97, "b": 0.9, "c": 0.7, "d": 0.6, "e": 0.55}
    truth = np.where(rng.random(20_000) < 0.75, 1, -1)
    is_correct = rng.random((len(truth), 5)) < list(accuracies.values())
    votes = np.where(is_correct, truth[:, None], -truth[:, None]) * (
        rng.random(is_correct.shape) < 0.8
    )
    df = table(
        spark,
        "a long, b long, c long, d long, e long, truth long",
        np.column_stack([votes, truth]).tolist(),
    )

    model = fit_label_model(df, {name: F.nullif(name, F.lit(0)) for name in accuracies})
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    model_accuracy = model.judge(df).filter(
        "(quality_probability >= 0.5) = (truth = 1)"
    ).count() / len(truth)
    for baseline in (votes.min(axis=1) >= 0, votes.sum(axis=1) >= 0):
        assert model_accuracy > np.mean(baseline == (truth == 1)) + 0.03


def test_rejects_documents_with_multiple_rule_violations_but_tolerates_one(spark):
    low_quality = [
        generate_text(seed, 150).upper().replace(" ", "### ") for seed in range(15)
    ]
    texts = [
        generate_text(0, 150) + "\nagain" * 3,
        *low_quality,
        *(generate_text(seed, 150) for seed in range(80)),
    ]
    signals = with_text_signals(documents(spark, enumerate(texts), "objections"))
    scored = fit_label_model(signals).judge(signals)
    assert values(scored.filter("quality_probability < 0.5"), "doc_id") == list(
        zip(range(1, 16))
    )
    assert values(scored.filter("doc_id = 0"), "objections") == [(["repeated_lines"],)]


def test_empty_input_falls_back_to_prior(spark):
    signals = with_text_signals(documents(spark, []))
    model = fit_label_model(signals)
    assert (
        model.good_share,
        len(set(model.accuracies().values())),
        values(model.judge(signals)),
    ) == (0.5, 1, [])
