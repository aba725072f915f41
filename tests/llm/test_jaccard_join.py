"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultlens.llm import jaccard_join as join_module
from faultlens.llm.batches import sizes_to_offsets
from faultlens.llm.jaccard_join import (
    choose_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from faultlens.llm.shingles import compute_intersection_sizes
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.rows import values


def corpus() -> list[tuple]:
    """Build near-duplicate chains and clusters of varied sizes, pairs at the threshold, and shared boilerplate."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate((7, 8, 12, 16, 24, 40, 90, 300)):
        words = generate_text(seed, 2 * length).split()
        texts += [
            " ".join(words[rng.randrange(3) : length + rng.randrange(length // 2)])
            for _ in range(10)
        ]
    base_words = generate_text(20, 120).split()
    texts += [
        " ".join(word if rng.random() > 0.02 else "other" for word in base_words)
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(30, 60)} {generate_text(seed, 12)}" for seed in range(40, 60)
    ]
    # Templated pages that match each other directly, then pages connected only through the bare template.
    texts += [f"{generate_text(31, 50)} number-{page % 9}" for page in range(12)]
    texts += [
        f"{generate_text(32, 60)} {generate_text(seed, 12 * (seed > 70))}"
        for seed in range(70, 80)
    ]
    return with_edge_case_rows(
        [
            *texts,
            "Two\tWords",
            "two  words",
            "two words more",
            "É",
            "é",
            generate_text(-1, 39_000),
        ]
    )


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for _, text in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in tokenized
    ]
    neighbors = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if left and 175 * len(left & right) >= 75 * (len(left) + len(right))
        }
        for left in shingle_sets
    ]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        expected.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min(ids, default=None),
                len(neighbors[i] - {i}),
            )
        )
    return sort_rows(expected)


@pytest.mark.parametrize(
    ("session", "plan"),
    [("spark", {}), ("spark_at_scale", {"boundary": 24, "block_sets": 3})],
    ids=["by cost", "light and heavy sets in small blocks"],
)
def test_components_and_link_counts_match_brute_force(request, session, plan):
    rows = corpus()
    docs = documents(
        request.getfixturevalue(session), rows, "owner", "digest", "n_links"
    )
    assert values(jaccard_join(docs, **plan)) == brute_force_jaccard_join(rows)


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.sets(st.integers(0, 150), min_size=1), min_size=30, max_size=60),
    st.integers(1, 30),
)
def test_intersection_sizes_are_exact_for_short_and_long_posting_lists(
    sets, num_indexed
):
    elements = np.array([x for members in sets for x in members])
    offsets = sizes_to_offsets(list(map(len, sets)))
    expected = [[len(left & right) for right in sets[:num_indexed]] for left in sets]
    assert (
        compute_intersection_sizes(elements, offsets, num_indexed).tolist() == expected
    )


@pytest.mark.parametrize(("list_size_bits", "boundary"), [(1, 4), (14, 41), (30, 401)])
def test_boundary_increases_with_posting_list_size(spark, list_size_bits, boundary):
    rows = [(size, size // 4, [list_size_bits << 57] * size) for size in (3, 40, 400)]
    assert (
        choose_boundary(
            table(spark, "n_shingles long, slack long, shingles array<long>", rows)
        )
        == boundary
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 50)
    expected = [
        (None, "alone"),
        (2, text),
        (2, "shares only the id"),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    docs = documents(
        spark,
        [(5, text), (None, text), (3, f"{text} more"), (2, text), *expected],
        "owner",
        "leads",
    )
    assert values(drop_near_duplicates(docs)) == sort_rows(
        (*row, "mine", "mine") for row in expected
    )


def make_near_duplicates(seed: int, count: int, max_edits: int) -> list[str]:
    """Generate near-duplicates of a 160-word text, with the same edits recurring across copies."""
    rng = random.Random(seed)
    words = generate_text(seed, 160).split()
    edits = (rng.sample(range(160), rng.randint(1, max_edits)) for _ in range(count))
    return [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in edits
    ]


def test_deduplication_matches_brute_force_for_components_with_core_and_peripheral_members(
    spark,
):
    rows = list(
        enumerate(
            [
                *make_near_duplicates(1, 150, 12),
                *make_near_duplicates(2, 100, 7),
                generate_text(1, 125),
                generate_text(3, 160),
            ]
        )
    )
    component_ids = sorted(
        {(component_id,) for _, _, component_id, _ in brute_force_jaccard_join(rows)}
    )
    assert len(component_ids) > 10
    assert (
        values(drop_near_duplicates(documents(spark, rows), block_sets=20), "doc_id")
        == component_ids
    )


def test_lightly_edited_duplicates_are_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    tiles, plan_tiles = [], join_module._tiles
    monkeypatch.setattr(
        join_module,
        "_tiles",
        lambda *args: tiles.append(plan_tiles(*args)) or tiles[-1],
    )
    docs = documents(
        spark,
        enumerate([*make_near_duplicates(1, 900, 2), *make_near_duplicates(2, 300, 2)]),
    )
    components = (
        jaccard_join(docs, block_sets=50).groupBy("component_id", "n_links").count()
    )
    assert values(components) == [(0, 899, 900), (900, 299, 300)]
    assert tiles[0].isEmpty()


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert values(jaccard_join(documents(spark, []))) == []
    with pytest.raises(ValueError, match="similarity"):
        jaccard_join(documents(spark, []), percent=50)


def test_very_long_near_duplicates_are_joined_without_enumerating_subsets(spark):
    words = list(map(str, range(400_000)))
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(words[1_000:]))])
    assert values(jaccard_join(docs, boundary=10)) == [
        (1, 399_996, 1, 1),
        (2, 398_996, 1, 1),
    ]
