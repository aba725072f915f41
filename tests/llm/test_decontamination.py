"""Tests for the FM-index and benchmark decontamination, checked against brute-force scans."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultlens.llm.decontamination import find_contamination, remove_contamination
from faultlens.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.rows import values

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = generate_text(1, 25).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:17]).upper().replace("É", "é")),
    (9, "É é"),
    (2, "one, TWO"),
    (2, "one, TWO"),
    (3, "?!"),
    (4, None),
    (None, "nameless item"),
    (5, "la " * 12),
]
TEXTS = [
    f"😀 {' - '.join(PASSAGE[3:16])}. {generate_text(2, 30)} {' '.join(PASSAGE[15:])}",
    " ".join(PASSAGE[:9]),
    " ".join(PASSAGE[9:18]),
    "a Nameless item; é é",
    "la " * 500,
]


def scan(text: str | None) -> tuple:
    word_matches = list(WORD_PATTERN.finditer(ascii_lower(text)))
    words = [match[0] for match in word_matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = WORD_PATTERN.findall(ascii_lower(item_text))
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            item_ids.add(item_id)
    starts = [
        word_matches[pos].start()
        for pos in sorted(hit_positions)
        if pos - 1 not in hit_positions
    ]
    ends = [
        word_matches[pos].end()
        for pos in sorted(hit_positions)
        if pos + 1 not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        starts,
        ends,
    )


@pytest.fixture
def benchmark(spark):
    return table(spark, "item_id long, text string", BENCHMARK_ITEMS)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_all_phrase_occurrences(sequence, phrase):
    terminated = [*sequence, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FMIndex(np.array(sequence, dtype=np.int32), sample_every=5)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 100, "block_bytes": 150}],
    ids=["at once", "shards and blocks"],
)
def test_find_contamination_matches_brute_force_scan(spark, benchmark, sizes):
    rows = with_edge_case_rows(TEXTS)
    result = find_contamination(
        documents(spark, rows, "findings", "n_hit", "FIELDS").coalesce(2),
        benchmark,
        **sizes,
    )
    actual = values(
        result,
        "doc_id",
        "n_words",
        "n_hit",
        "items",
        "spans.start",
        "spans.end",
        "findings",
        "FIELDS",
    )
    assert actual == sort_rows(
        (doc_id, *scan(text), "mine", "mine") for doc_id, text in rows
    )


def test_removing_contamination_creates_no_new_matches(spark, benchmark):
    texts = ["😀 one one two two!", "One two.", "clean", "", None]
    cleaned = remove_contamination(
        documents(spark, enumerate(texts), "spans"), benchmark
    )
    assert values(cleaned) == [
        (0, "😀 one … two!", "mine"),
        (2, "clean", "mine"),
        (3, "", "mine"),
        (4, None, "mine"),
    ]
    assert find_contamination(cleaned, benchmark).filter("n_hit > 0").isEmpty()


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert values(find_contamination(documents(spark, []), benchmark)) == []
    unmatched = find_contamination(documents(spark, [(1, "a b")]), benchmark.limit(0))
    assert values(unmatched, "n_words", "n_hit") == [(2, 0)]
