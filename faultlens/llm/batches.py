"""Vectorized text processing on flat NumPy arrays, handling thousands of texts per batch in bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(members: bytes, negate: bool = False) -> bytes:
    """Build a lookup table for ``TextBatch.marks`` that matches the given bytes, or all others if ``negate`` is set."""
    return bytes((byte in members) != negate for byte in range(256))


NOT_SPACE = byte_class(b" \t\n\v\f\r", negate=True)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, column) pairs and their counts. Column indices must be below 2^32."""
    keys = np.sort(rows << 32 | columns)
    run_starts = np.flatnonzero(mark_run_starts(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def lists(offsets: np.ndarray, values: Any) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values. The mapping is bijective, so it introduces no collisions."""
    values = values.astype(np.uint64) * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


class TextBatch:
    """A batch of texts stored in one contiguous UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        self.array = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.array.offset
        )
        self.data = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class`` table."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(byte_table)), self.bounds)
        )


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the segments of ``data`` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class TokenizedBatch:
    """A text batch split into tokens, each a maximal run of bytes matching a ``byte_class`` table.

    ``starts`` and ``ends`` are the tokens' byte offsets, ``bounds`` holds the index of each text's first token, and
    ``codes`` holds each token's index in ``vocabulary``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, batch: TextBatch, byte_table: bytes = NOT_SPACE, lower: bool = False
    ):
        in_token = batch.marks(byte_table)
        is_continuation = np.zeros(len(in_token) + 1, dtype=bool)
        is_continuation[1:-1] = in_token[1:] & in_token[:-1]
        is_continuation[batch.bounds] = False
        self.starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, batch.bounds)
        self.counts = np.diff(self.bounds)

        offsets = np.append(np.column_stack([self.starts, self.ends]), len(in_token))
        tokens_and_separators = split_bytes(
            batch.data.lower() if lower else batch.data, offsets
        )
        encoded = tokens_and_separators.take(
            np.arange(0, len(tokens_and_separators), 2)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.starts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of each n-gram. A text with tokens but fewer than ``ngram_size`` is one n-gram."""
        is_start = self.remaining() >= ngram_size
        is_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        distinct_tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_tokens),
            np.uint64,
            len(distinct_tokens),
        )[self.codes]

    def window_hashes(self, token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each token, truncating n-grams at the end of their text."""
        remaining = self.remaining()
        ngram_hashes = token_hashes.copy()
        for shift in range(1, ngram_size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-shift] += token_hashes[shift:] * (remaining[:-shift] > shift)
        return ngram_hashes

    def repeats(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Find n-grams repeated within a text, and return the start indices of each pair of consecutive occurrences."""
        starts = np.flatnonzero(self.remaining() >= ngram_size)
        text_token_hashes = mix64(
            offsets_to_segment_ids(self.bounds) << 32 | self.codes
        )
        keys = self.window_hashes(text_token_hashes, ngram_size)[starts]
        order = np.argsort(keys, kind="stable")
        duplicate_indices = np.flatnonzero(~mark_run_starts(keys[order]))
        return starts[order[duplicate_indices - 1]], starts[order[duplicate_indices]]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, batch) pairs of whole texts up to ``max_bytes`` each. An oversized text gets its own batch."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    for row_slice in chunk_by_size(np.diff(offsets), max_bytes):
        yield row_slice, TextBatch(texts[row_slice])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about one slice, unless the session already sets a limit.

    Spark's default batches of full texts are many times larger, and their buffers use off-heap executor memory.
    """
    # A batch includes the row that exceeds the limit, so leave headroom in the slice for that row.
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF,
        spark.conf.get(_MAX_BATCH_BYTES_CONF, None) or str(SLICE_BYTES * 7 // 8),
    )


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise retain it in later stages."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through libc, so releasing Arrow's pool does not affect its memory.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def make_text_udf(
    batch_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build a struct-valued Arrow UDF from ``batch_fn``, which must return one array per field of ``schema``.

    For each slice, ``batch_fn`` receives the first column as a ``TextBatch`` and any other columns as Arrow arrays.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_slices(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice, batch in iter_text_slices(columns[0], max_bytes):
            values = batch_fn(batch, *(column[row_slice] for column in columns[1:]))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(chunks)

    return F.arrow_udf(process_slices, result_type)
