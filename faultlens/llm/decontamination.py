"""Detect and remove benchmark contamination in training text, using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes their words. Every benchmark n-gram is
looked up by backward search, its occurrences are located, and overlapping matches are merged into removal spans.
Matching is exact, and the corpus is never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.batches import (
    SLICE_BYTES,
    TextBatch,
    TokenizedBatch,
    byte_class,
    lists,
    offsets_to_segment_ids,
    concat_ranges,
    make_text_udf,
)
from faultlens.llm.fm_index import FMIndex
from faultlens.llm.frames import (
    get_unused_column_name,
    store,
    with_expensive_column,
    with_struct_fields,
)
from faultlens.llm.spans import replace_spans

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20
# The marker is tokenized as a word, so the text on either side of a removed span cannot form a new match.
REMOVAL_MARKER = "…"

_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
_SEPARATOR, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, items array<string>, spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans`` to ``docs``, replacing any columns with those names.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram is ``window``
    consecutive words of a ``benchmark`` row (``item_id``, ``text``), or all of its words if the row is shorter.
    ``n_hit`` counts the words covered by any n-gram match, ``items`` holds the matched item IDs as sorted strings,
    and ``spans`` holds the runs of matched words, as both code point and word offsets.

    Null or empty text has no words. An item with a null ID still matches but is omitted from ``items``. Every row,
    including duplicates, gets its own result, and a text longer than ``shard_bytes`` gets its own shard. An empty
    benchmark matches nothing, and an empty ``docs`` returns no rows.

    The benchmark's size is computed, and it is sent to the tasks in blocks of about ``block_bytes``. Each block
    requires one pass over the corpus.
    """
    findings_col = get_unused_column_name(docs, "findings")
    return with_struct_fields(
        _with_findings(docs, findings_col, benchmark, window, shard_bytes, block_bytes),
        F.col(findings_col),
    ).drop(findings_col)


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Replace each span reported by ``find_contamination`` with an ellipsis, preserving the columns of ``docs``.

    Documents in which every word matches are dropped. Uncontaminated, null and empty texts are unchanged.
    """
    findings_col = get_unused_column_name(docs, "findings")
    annotated_df = _with_findings(
        docs, findings_col, benchmark, window, SLICE_BYTES, BENCHMARK_BLOCK_BYTES
    )
    findings = annotated_df[findings_col]
    filtered_df = annotated_df.where(
        (findings["n_hit"] == 0) | (findings["n_hit"] < findings["n_words"])
    )
    return filtered_df.withColumn(
        "text", replace_spans(F.col("text"), findings["spans"], REMOVAL_MARKER)
    ).drop(findings_col)


def _with_findings(
    docs: DataFrame,
    findings_col: str,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    spans = F.array().cast(_SPANS_TYPE)
    items = F.array().cast("array<string>")
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = make_text_udf(
            partial(_search_shard, _BenchmarkNgrams(block, window)),
            _FINDINGS_SCHEMA,
            shard_bytes,
        )
        docs = with_expensive_column(
            store(docs, "contamination") if block_index else docs,
            findings_col,
            search_udf("text", spans, items),
        )
        spans = F.col(findings_col)["spans"]
        items = F.col(findings_col)["items"]
    return docs


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        yield items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        ).toArrow()


class _BenchmarkNgrams:
    """The n-grams of one block of benchmark items, stored as ranges into its token sequence."""

    def __init__(self, block: pa.Table, window: int):
        words = TokenizedBatch(
            TextBatch(block["text"].combine_chunks()), _WORD_BYTES, lower=True
        )
        self.codes = words.codes
        self.vocabulary = words.vocabulary
        self._item_bounds = words.bounds
        self.starts = words.window_starts(window).astype(np.int32)
        self.lengths = np.minimum(words.remaining()[self.starts], window).astype(
            np.int32
        )
        self._item_ids = block["item_id"].combine_chunks()

    def item_ids(self, phrases: np.ndarray) -> np.ndarray:
        item_indices = (
            np.searchsorted(self._item_bounds, self.starts[phrases], side="right") - 1
        )
        return self._item_ids.take(item_indices).to_numpy(zero_copy_only=False)


def _search_shard(
    phrases: _BenchmarkNgrams,
    texts: TextBatch,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> dict:
    """Search one shard for benchmark n-grams and merge the matches with those from earlier benchmark blocks."""
    words = TokenizedBatch(texts, _WORD_BYTES, lower=True)
    index = FMIndex(np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(0)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[phrases.codes], phrases.starts, phrases.lengths
    )

    # Deduplicate n-grams shared by several items so that each is located only once.
    matched_ngrams = np.flatnonzero(counts)
    _, first_indices, ngram_ids = np.unique(
        first_rows[matched_ngrams] << 31 | phrases.lengths[matched_ngrams], True, True
    )
    unique_ngrams = matched_ngrams[first_indices]
    positions = index.locate(
        concat_ranges(first_rows[unique_ngrams], counts[unique_ngrams])
    )
    hit_ngram_ids = np.repeat(np.arange(len(unique_ngrams)), counts[unique_ngrams])
    hit_doc_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(texts) + 1), positions, side="right"
        )
        - 1
    )

    previous_spans = earlier_spans.flatten()
    previous_doc_indices = _get_parent_indices(earlier_spans)
    starts = np.append(
        positions - hit_doc_indices,
        words.bounds[previous_doc_indices]
        + previous_spans.field("first_word").to_numpy(),
    )
    ends = starts + np.append(
        phrases.lengths[unique_ngrams][hit_ngram_ids],
        previous_spans.field("n_words").to_numpy(),
    )
    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(words) + 1) for offsets in (starts, ends)
    )
    hit_mask = np.cumsum(start_counts - end_counts)[:-1] > 0

    doc_ngrams = pd.DataFrame(
        {"text": hit_doc_indices, "wording": hit_ngram_ids}
    ).drop_duplicates()
    items = doc_ngrams.merge(
        pd.DataFrame(
            {"wording": ngram_ids, "item": phrases.item_ids(matched_ngrams)}
        ).drop_duplicates()
    )
    previous_doc_items = pd.DataFrame(
        {
            "text": _get_parent_indices(earlier_items),
            "item": earlier_items.flatten().to_pandas(),
        }
    )
    items = (
        pd.concat([items[["text", "item"]], previous_doc_items])
        .dropna()
        .drop_duplicates()
        .sort_values(["text", "item"])
    )
    return {
        "n_words": words.counts,
        "n_hit": words.total(hit_mask),
        "items": lists(
            items["text"].searchsorted(np.arange(len(texts) + 1)),
            pa.array(items["item"], pa.string()),
        ),
        "spans": _merge_hit_spans(texts, words, hit_mask),
    }


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    return offsets_to_segment_ids(list_array.offsets.to_numpy())


def _merge_hit_spans(
    texts: TextBatch, words: TokenizedBatch, hit_mask: np.ndarray
) -> pa.Array:
    """Merge consecutive matched words into maximal spans within each document."""
    continues_span = np.zeros(len(hit_mask) + 1, dtype=bool)
    continues_span[1:-1] = hit_mask[1:] & hit_mask[:-1]
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(hit_mask & ~continues_span[:-1])
    last_words = np.flatnonzero(hit_mask & ~continues_span[1:])
    span_offsets = np.searchsorted(first_words, words.bounds)
    doc_indices = offsets_to_segment_ids(span_offsets)

    byte_offsets = np.stack(
        [texts.bounds[doc_indices], words.starts[first_words], words.ends[last_words]]
    )
    doc_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(texts.marks(_CONTINUATION_BYTES)), byte_offsets
    )
    fields = [
        starts - doc_starts,
        ends - doc_starts,
        first_words - words.bounds[doc_indices],
        last_words - first_words + 1,
    ]
    return lists(
        span_offsets,
        pa.StructArray.from_arrays(fields, ["start", "end", "first_word", "n_words"]),
    )
