"""Read and write a corpus as range-coded token ids.

The output is a directory of shards in ascending ``doc_id`` order. A shard is an uncompressed Parquet file with one row
per block: its offset, its document ids and lengths, and the bytes from ``range_coder.encode_block``. Parquet is only
the container format. It lets Spark commit the files safely on any file system, and lets readers select blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlens.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    split_bytes,
    limit_arrow_batch_size,
    lists,
    iter_text_slices,
)
from faultlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from faultlens.llm.tokenizing import TextEncoder

END_ID = 2
SHARD_DOCUMENTS, SHARD_BYTES = 50_000, 256 << 20

_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "coded": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are megabytes in size, so check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int = END_ID,
    shard_documents: int = SHARD_DOCUMENTS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = SLICE_BYTES,
) -> None:
    """Write each text's token ids, followed by the EOS token ``end_id``, to the new directory ``path``.

    The shard count is chosen so that shards average at most ``shard_documents`` documents and ``shard_bytes`` of text.
    A block holds whole documents totalling at most ``block_bytes`` of text, or one oversized document. Null or empty
    text is written as just ``end_id``. Null ``doc_id`` values sort first, ties are ordered by text hash, and duplicate
    rows are preserved. Other columns are ignored. Empty input produces a directory with no blocks.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    min_shards = F.greatest(
        F.count("*") / shard_documents, F.sum(F.octet_length("text")) / shard_bytes
    )
    n_shards = max(
        texts.agg(F.ceil(min_shards)).first()[0],
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    # The input partition id is the final tie-breaker, which spreads heavily duplicated rows over shards to avoid skew.
    keyed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["doc_id", "text_hash"]
    sorted_docs = keyed.repartitionByRange(
        n_shards, *sort_keys, "origin"
    ).sortWithinPartitions(sort_keys)
    blocks = sorted_docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(
        partial(_encode_shard, encoder, end_id, block_bytes),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the EOS token. A corrupt block fails the read.
    """
    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(path)
    shard_sizes = sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_starts = dict(
        zip(
            (shard for shard, _ in shard_sizes),
            sizes_to_offsets([size for _, size in shard_sizes]).tolist(),
        )
    )
    return blocks.mapInArrow(
        partial(_decode_blocks, shard_starts), from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _encode_shard(
    encoder: TextEncoder,
    end_id: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], block_bytes):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            doc_index = [
                lists([0, len(texts)], values)
                for values in (batch["doc_id"][rows], np.diff(offsets) + 1)
            ]
            yield pa.record_batch(
                [[shard], [start], [len(ids)], *doc_index, [encode_block(ids)]],
                schema=_BLOCK_SCHEMA,
            )
            start += len(ids)


def _decode_blocks(
    shard_starts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids = decode_block(block["coded"].as_py())
            lengths = block["lengths"].values
            offsets = sizes_to_offsets(lengths.to_numpy())
            if not offsets[-1] == len(ids) == block["n_tokens"].as_py():
                raise CorruptBlockError(
                    "the document lengths of a token block do not add up to its ids"
                )
            starts = (
                shard_starts[block["shard"].as_py()]
                + block["start_in_shard"].as_py()
                + offsets[:-1]
            )
            packed_ids = split_bytes(ids.tobytes(), 4 * offsets).cast(pa.binary())
            yield pa.record_batch(
                [block["doc_ids"].values, starts, lengths, packed_ids],
                schema=_DOCUMENT_SCHEMA,
            )
