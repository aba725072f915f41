"""Test tokenization, range coding and token files with lossless round trips."""

from __future__ import annotations

import os
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultlens.llm.batches import TextBatch
from faultlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from faultlens.llm.token_files import read_token_files, write_token_files
from faultlens.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.corpus import documents, sort_rows, generate_text, with_edge_case_rows
from tests.rows import values

RNG = np.random.default_rng(1)
FRAGMENTS = [*"  \n\tas'.é1×\xa0\x85\x1c\u2003😀", "re", "<|endoftext|>"]


def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(name):
    texts = [
        "".join(RNG.choice(FRAGMENTS, size)) for size in RNG.integers(0, 10, 5_000)
    ]
    ids, offsets = TextEncoder(f"{os.environ['TOKENIZER_DIR']}/{name}").encode(
        TextBatch(pa.array(texts))
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(load_reference_tokenizer(name), texts)
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_counts_match_reference_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr("faultlens.llm.tokenizing._COUNTED_PIECES", 20)
    rng = np.random.default_rng(2)
    encoder = TextEncoder(f"{os.environ['TOKENIZER_DIR']}/{name}")
    texts = [
        None,
        *("".join(rng.choice(FRAGMENTS, size)) for size in rng.integers(0, 10, 5_000)),
    ]
    assert encoder.lengths(TextBatch(pa.array(texts))).tolist() == list(
        map(len, map(load_reference_tokenizer(name), texts))
    )
    assert encoder.lengths(TextBatch(pa.array([None, ""]))).tolist() == [0, 0]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), max_size=40),
    st.integers(1, 30),
)
def test_range_coder_round_trips_arbitrary_ids(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def generate_markov_tokens(order: int) -> np.ndarray:
    """Generate tokens from 61 equally frequent IDs (5.9 bits each), mostly determined by the previous ``order`` IDs."""
    ids = [1, 1]
    for sample in RNG.integers(0, 6_100, 100_000).tolist():
        ids.append(
            sample if sample < 61 else (1 + ids[-1] + (order - 1) * 19 * ids[-2]) % 61
        )
    return np.array(ids)


@pytest.mark.parametrize(
    ("ids", "bits"),
    [
        (RNG.integers(0, 50_000, 300_000), 17),
        (RNG.geometric(0.5, 100_000), 2.5),
        (generate_markov_tokens(1), 1),
        (generate_markov_tokens(2), 2),
    ],
    ids=["noise", "order 0", "order 1", "order 2"],
)
def test_compression_meets_bits_per_token_limit_for_each_context_order(ids, bits):
    block = encode_block(ids)
    assert 8 * len(block) < bits * len(ids)
    assert np.array_equal(decode_block(block), ids)


def test_detects_corruption_or_truncation_at_any_byte():
    block = encode_block(np.arange(50) % 7)
    for offset in range(len(block)):
        # Simulate corruption by truncating the block or flipping a bit.
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_writes_all_documents_in_id_order_as_independently_decodable_blocks(
    spark, target
):
    rows = with_edge_case_rows([generate_text(seed, 60) for seed in range(30)])
    encode = load_reference_tokenizer()
    docs = documents(spark, reversed(rows), "origin", "text_hash")
    write_token_files(docs, target, TextEncoder(), shard_documents=4, block_bytes=1_000)

    stored = values(
        read_token_files(spark, target), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, packed = zip(*stored)
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert list(zip(doc_ids)) == sort_rows(zip(doc_ids))
    actual = sort_rows(
        zip(doc_ids, (np.frombuffer(ids, "<u4").tolist() for ids in packed))
    )
    assert actual == sort_rows((doc_id, [*encode(text), 2]) for doc_id, text in rows)

    blocks = [
        block.as_py()
        for path in sorted(Path(target).glob("part-*"))
        for block in pq.read_table(path)["coded"]
    ]
    assert len(blocks) > 12
    assert b"".join(decode_block(block).tobytes() for block in blocks) == b"".join(
        packed
    )


def test_long_documents_are_sharded_by_byte_size(spark, target):
    count = 2 * spark.sparkContext.defaultParallelism
    write_token_files(
        documents(spark, enumerate(["word " * 200] * count)),
        target,
        TextEncoder(),
        shard_bytes=1_000,
    )
    assert len(list(Path(target).glob("part-*"))) == count


def test_empty_input_writes_no_blocks(spark, target):
    write_token_files(documents(spark, []), target, TextEncoder())
    assert values(read_token_files(spark, target)) == []
