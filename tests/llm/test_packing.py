"""Test best-fit packing against a brute-force bin search and check its output invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultlens.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_best_fit,
    pack_documents,
)
from faultlens.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.rows import values

ITEM_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
BITS = st.sampled_from([0, 1, 2, 4, 1 << 70])


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1, max_size=40))
def test_assigns_each_item_to_tightest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        bins += [] if bins and not bins[-1] else [[]]
        candidates = [
            (-sum(item[0] for item in packed), bin_id)
            for bin_id, packed in enumerate(bins)
            if sum(item[0] for item in packed) + size <= 10
            and not any(s & source or c & cluster for _, s, c in packed)
        ]
        negated_offset, bin_id = min(candidates)
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert best_fit(*zip(*items), capacity=10) == expected


def test_packs_every_token_once_with_high_utilization_and_no_conflicts(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + [None, *"abcdefghijk"]
    rows = [
        (n, rng.choice(sources), rng.choice([None, 1, n]), rng.randint(1, 260))
        for n in range(1_500)
    ]
    rows += [(7_000, "a", 2, 30)] * 500 + [
        (None, None, None, 40),
        (7_001, "a", 1, 10_050),
    ]
    items = table(spark, ITEM_SCHEMA, rows).withColumns(
        {"group": F.lit(0), "length": F.lit(0)}
    )
    chunks = values(pack_best_fit(items, capacity=100, group_documents=400))
    assert chunks == values(
        pack_best_fit(items.repartition(3), capacity=100, group_documents=400)
    )

    expected = Counter(
        (doc_id, start, min(100, size - start))
        for doc_id, *_, size in rows
        for start in range(0, size, 100)
    )
    assert (
        Counter((doc_id, start, size) for doc_id, *_, start, size in chunks) == expected
    )
    bins = defaultdict(list)
    for _, source, cluster, bin_id, offset, _, size in chunks:
        bins[bin_id].append((offset, offset + size, source, cluster))
    for packed in bins.values():
        starts, ends, *label_columns = zip(*sorted(packed))
        assert starts == (0, *ends[:-1]) and ends[-1] <= 100
        assert all(
            labels.count(label) == 1
            for labels in label_columns
            for label in labels
            if label is not None
        )
    num_bins_at_default_group_size = (
        pack_best_fit(items, capacity=100).select("bin_id").distinct().count()
    )
    assert sum(row[3] for row in rows) > 0.97 * 100 * num_bins_at_default_group_size
    assert (
        len({bin_id >> 32 for doc_id, _, _, bin_id, *_ in chunks if doc_id == 7_000})
        == 6
    )


def test_documents_without_tokens_get_null_bin_and_empty_input_returns_no_rows(spark):
    chunks = pack_best_fit(
        table(spark, ITEM_SCHEMA, [(1, "a", 1, None), (2, "a", 1, 0), (3, "a", 1, -4)])
    )
    assert values(chunks, "doc_id", "bin_id", "n_tokens") == [
        (1, None, 0),
        (2, None, 0),
        (3, None, 0),
    ]
    assert values(pack_best_fit(table(spark, ITEM_SCHEMA, []))) == []


def test_assembled_sequences_preserve_all_tokens_and_separate_duplicates(spark):
    texts = ["a copy", "a copy", generate_text(1, 3_000), *EDGE_CASE_TEXTS]
    encoder = TextEncoder()
    docs = (
        documents(spark, enumerate(texts), "cluster", "n_tokens")
        .withColumn("source", F.col("doc_id"))
        .coalesce(1)
    )
    tokens = docs.select("doc_id", F.array_append(encoder.ids("text"), 2).alias("ids"))
    unpacked = defaultdict(list)
    for _, doc_ids, lengths, ids in values(
        assemble_sequences(pack_documents(docs, encoder, capacity=512), tokens)
    ):
        assert len(ids) == sum(lengths) <= 512 and not {0, 1} <= set(doc_ids)
        for doc_id, length in zip(doc_ids, lengths):
            unpacked[doc_id] += ids[:length]
            ids = ids[length:]
    assert unpacked == dict(values(tokens))
