"""Build word shingle sets from texts and compute exact intersection sizes within bounded groups of sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column

from faultlens.llm.batches import (
    TextBatch,
    TokenizedBatch,
    sizes_to_offsets,
    chunk_by_size,
    lists,
    offsets_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    make_text_udf,
)

_SLICE_BYTES = 1 << 20
_MAX_PAIRS_PER_CHUNK = 1 << 21
_DENSE_COLUMNS = 1024
# Scanning one posting list entry costs about as much as this many cells of a matrix product.
_CELLS_PER_STEP = 256


def shingle_set(text_col: str, shingle_size: int) -> Column:
    """Return the text's distinct shingle hashes in ascending order."""

    def compute_shingles(texts: TextBatch) -> dict:
        shingles, offsets = _compute_shingle_sets(texts, shingle_size)
        return {"shingles": lists(offsets, shingles)}

    return make_text_udf(compute_shingles, "shingles array<long>", _SLICE_BYTES)(
        text_col
    )["shingles"]


def shingle_summary(text_col: str, shingle_size: int, percent: int) -> Column:
    """Return a struct with the shingle set's size ``n_shingles``, its 128-bit ``digest`` and its ``lowest`` hashes.

    ``lowest`` holds ``n_lowest`` hashes: ``percent`` percent of the set, rounded up.
    """

    def summarise(texts: TextBatch) -> dict:
        shingles, offsets = _compute_shingle_sets(texts, shingle_size)
        prefix_sizes = -(-np.diff(offsets) * percent // 100)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "n_lowest": prefix_sizes,
            "lowest": lists(
                sizes_to_offsets(prefix_sizes),
                shingles[concat_ranges(offsets[:-1], prefix_sizes)],
            ),
        }

    schema = "n_shingles long, digest binary, n_lowest long, lowest array<long>"
    return make_text_udf(summarise, schema, _SLICE_BYTES)(text_col)


def _compute_shingle_sets(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, with per-text offsets into it."""
    words = TokenizedBatch(texts, lower=True)
    starts = words.window_starts(shingle_size)
    shingles = words.window_hashes(words.hashes(), shingle_size)[starts].view(np.int64)
    offsets = np.searchsorted(starts, words.bounds)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][words.counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def compute_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray, n_indexed: int
) -> np.ndarray:
    """Return the intersection size of every set with each of the first ``n_indexed`` sets.

    Each set scans its elements' posting lists in an inverted index. Long posting lists, typical of near-duplicates,
    are handled by dense matrix multiplication instead.
    """
    _, codes, occurrences = np.unique(elements, return_inverse=True, return_counts=True)
    set_ids = offsets_to_segment_ids(offsets)
    n_sets = len(offsets) - 1
    posting_sizes = np.bincount(codes[: offsets[n_indexed]], minlength=len(occurrences))
    is_dense = occurrences * posting_sizes * _CELLS_PER_STEP > n_sets * n_indexed
    counts = np.zeros((n_sets, n_indexed), dtype=np.int64)

    posting_starts = sizes_to_offsets(posting_sizes)
    postings = set_ids[np.argsort(codes[: offsets[n_indexed]])]
    n_pairs = np.where(is_dense, 0, posting_sizes)[codes]
    for chunk in chunk_by_size(n_pairs, _MAX_PAIRS_PER_CHUNK):
        cells = (
            np.repeat(set_ids[chunk] * n_indexed, n_pairs[chunk])
            + postings[concat_ranges(posting_starts[codes[chunk]], n_pairs[chunk])]
        )
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)

    dense_mask = is_dense[codes]
    rows = set_ids[dense_mask]
    columns = (np.cumsum(is_dense) - 1)[codes[dense_mask]]
    order = np.argsort(columns)
    block_offsets = np.searchsorted(
        columns[order], np.arange(0, is_dense.sum() + _DENSE_COLUMNS, _DENSE_COLUMNS)
    )
    for start, end in pairwise(block_offsets):
        matrix = np.zeros((n_sets, _DENSE_COLUMNS), dtype=np.float32)
        matrix[rows[order[start:end]], columns[order[start:end]] % _DENSE_COLUMNS] = 1
        counts += (matrix @ matrix[:n_indexed].T).astype(np.int64)
    return counts
