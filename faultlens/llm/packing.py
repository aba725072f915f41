"""Best-fit bin packing of documents into training sequences, with related documents in separate sequences.

A document is split only if it is longer than a sequence. No sequence contains two documents from the same source or
duplicate cluster, so a model cannot predict a document by copying from another in its context.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlens.llm.batches import concat_ranges
from faultlens.llm.frames import store
from faultlens.llm.tokenizing import TextEncoder

CAPACITY = 2048
GROUP_DOCUMENTS = 4096

_IDENTITY_COLUMNS = ["doc_id", "source", "cluster"]
_PLACEMENT_SCHEMA = "bin_id long, bin_offset long, token_start long, n_tokens long"


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = CAPACITY,
    cluster: str | None = None,
    separate_sources: bool = True,
) -> DataFrame:
    """Pack full texts with ``pack_best_fit``, adding one end token each. A null or empty text has only that token.

    ``cluster`` names a column such as the Jaccard join's ``component_id``. By default, identical texts form a cluster.
    A source needs at least one bin per document, so if bins are large and one source dominates, they stay underfilled
    unless ``separate_sources`` is disabled.
    """
    sources = F.when(F.lit(separate_sources), F.col("source")).alias("source")
    clusters = (
        F.col(cluster) if cluster else F.when(F.col("text") != "", F.xxhash64("text"))
    )
    lengths = (encoder.count("text") + 1).alias("n_tokens")
    return pack_best_fit(
        docs.select("doc_id", sources, clusters.alias("cluster"), lengths), capacity
    )


def pack_best_fit(
    items: DataFrame, capacity: int = CAPACITY, group_documents: int = GROUP_DOCUMENTS
) -> DataFrame:
    """Pack ``items`` (``doc_id``, ``source``, ``cluster``, ``n_tokens``) into bins of ``capacity`` tokens.

    Each output row is a chunk of ``n_tokens`` tokens, starting at ``token_start`` in its document and at ``bin_offset``
    in bin ``bin_id``. Every token is placed exactly once, and a document's chunks have ascending bin ids. Documents are
    hash-partitioned into groups of about ``group_documents``, which are packed independently, so the result does not
    depend on the input partitioning and a dominant source or cluster is spread across all groups.

    A null source or cluster never conflicts. A document with a null or non-positive length produces one row with zero
    tokens and a null bin. Duplicate rows and null ids are packed normally, and length ties are broken by id. Other
    columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1 or group_documents < 1:
        raise ValueError("capacity and group_documents must be positive")
    lengths = items.select(
        *_IDENTITY_COLUMNS,
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length"),
    )
    row_counts = store(lengths.groupBy(lengths.columns).count(), "lengths")
    n_groups = math.ceil(
        (row_counts.agg(F.sum("count")).first()[0] or 1) / group_documents
    )

    # Salt duplicate rows with an index so they hash to different groups. Exploding in two steps keeps the arrays small.
    last_index = F.col("count") - 1
    step = F.lit(group_documents)
    salted = row_counts.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_index, step))
    )
    salted = salted.withColumn(
        "copy",
        F.explode(F.sequence("run", F.least(last_index, F.col("run") + step - 1))),
    )
    partitioned = salted.select(
        *lengths.columns,
        F.pmod(F.xxhash64(*lengths.columns, "copy"), F.lit(n_groups)).alias("group"),
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    schema = StructType(
        [
            *row_counts.select(_IDENTITY_COLUMNS).schema,
            *StructType.fromDDL(_PLACEMENT_SCHEMA),
        ]
    )
    return partitioned.groupBy("group").applyInArrow(pack, schema)


def assemble_sequences(chunks: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each bin's ``doc_ids``, chunk ``lengths`` and concatenated token ``ids``, without padding.

    ``tokens`` must have one row per ``doc_id``, with its ``ids`` array. Chunks with no bin or matching id are dropped.
    """
    token_ids = F.slice(
        "ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    joined = chunks.filter(F.col("bin_id").isNotNull()).join(
        tokens.select("doc_id", "ids"), "doc_id"
    )
    sorted_chunks = F.sort_array(
        F.collect_list(
            F.struct("bin_offset", "doc_id", "n_tokens", token_ids.alias("ids"))
        )
    )
    return (
        joined.groupBy("bin_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "bin_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.n_tokens").alias("lengths"),
            F.flatten("parts.ids").alias("ids"),
        )
    )


def best_fit(
    sizes: list[int], sources: list[int], clusters: list[int], capacity: int
) -> list[tuple[int, int]]:
    """Assign each item a bin and offset, in input order. ``sources`` and ``clusters`` hold conflict bitmaps.

    Open bins are sorted by free space. The search starts at the first bin with enough space and stops at the first
    whose bitmaps do not overlap the item's.
    """
    open_bins: list[tuple[int, int]] = []
    bin_sources, bin_clusters, placements = [], [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        for index in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_id = open_bins[index]
            if not (bin_sources[bin_id] & source or bin_clusters[bin_id] & cluster):
                del open_bins[index]
                break
        else:
            free_space, bin_id = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        bin_sources[bin_id] |= source
        bin_clusters[bin_id] |= cluster
        placements.append((bin_id, capacity - free_space))
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return placements


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by(
        [(name, "ascending") for name in (*_IDENTITY_COLUMNS, "length")]
    )
    lengths = group["length"].to_numpy()
    n_chunks = np.maximum(1, -(-lengths // capacity))
    doc_idx = np.repeat(np.arange(len(group)), n_chunks)
    starts = capacity * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    sizes = np.minimum(capacity, lengths[doc_idx] - starts)
    sources, clusters = (
        _dictionary_encode(group[name]) for name in ("source", "cluster")
    )
    # Documents in a source or cluster need separate bins. Pack the source or cluster that leaves the most free space
    # first, so other documents can fill that space.
    free_space = -lengths % capacity
    is_priority = max(
        (
            _mark_max_free_space_group(codes, free_space)
            for codes in (sources, clusters)
        ),
        key=free_space.dot,
    )
    order = np.lexsort([-sizes, ~is_priority[doc_idx] & (sizes < capacity), sizes == 0])
    doc_idx = doc_idx[order]
    starts = starts[order]
    sizes = sizes[order]

    chunks = group.select(_IDENTITY_COLUMNS).take(doc_idx)
    is_empty = sizes == 0
    placements = best_fit(
        sizes[~is_empty].tolist(),
        _build_conflict_bitmaps(sources[doc_idx]),
        _build_conflict_bitmaps(clusters[doc_idx]),
        capacity,
    )
    bins, offsets = np.array(placements + [(0, 0)] * np.count_nonzero(is_empty)).T
    placement_cols = {
        "bin_id": pa.array(group["group"][0].as_py() << 32 | bins, mask=is_empty),
        "bin_offset": pa.array(offsets, mask=is_empty),
        "token_start": starts,
        "n_tokens": sizes,
    }
    return pa.table(dict(zip(_IDENTITY_COLUMNS, chunks.columns)) | placement_cols)


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    """Encode distinct values as integers starting at 1, with 0 for null."""
    return (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )


def _mark_max_free_space_group(codes: np.ndarray, free_space: np.ndarray) -> np.ndarray:
    """Return a mask of the documents whose non-null code has the largest total ``free_space``."""
    return codes == 1 + np.bincount(codes, free_space, minlength=2)[1:].argmax()


def _build_conflict_bitmaps(codes: np.ndarray) -> list[int]:
    """Assign one bit to each non-null value repeated in the group. Other values cannot conflict and map to 0."""
    shared = np.bincount(codes) > 1
    shared[0] = False
    return [
        is_shared << bit
        for is_shared, bit in zip(
            shared[codes].tolist(), np.cumsum(shared)[codes].tolist()
        )
    ]
