"""Encode text as token ids using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultlens.llm.batches import (
    TextBatch,
    sizes_to_offsets,
    byte_class,
    split_bytes,
    lists,
    make_text_udf,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_PIECES = 690_000
_REMEMBERED_BYTES = 40
# Token counting caches only one integer per piece and runs with a smaller memory budget.
_COUNTED_PIECES = 170_000
_COUNTING_SLICE_BYTES = 1 << 19
_END_OF_LATIN = 0x250
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_VISIBLE_ASCII = byte_class(bytes(range(0x21, 0x7F)))
_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())


class TextEncoder:
    """Encode full texts exactly as ``tokenizers`` does, adding no special tokens and treating any as plain text.

    The tokenizer file is read on the driver and serialized with the tasks. It defaults to ``byte_bpe_50k.json`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable.

    A byte-level tokenizer never merges across the start of a word. In that case texts are split into pieces at those
    boundaries and each task only tokenizes the pieces it has not cached, which is several times faster.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self._by_pieces = _is_plain_byte_level(json.loads(self._definition))
        self._tokenizer = None

    def count(self, text: Column | str) -> Column:
        """Return the token count of each text, or 0 for null."""
        count_udf = make_text_udf(
            lambda texts: {"count": self.lengths(texts)},
            "count long",
            _COUNTING_SLICE_BYTES,
        )
        return count_udf(F.make_valid_utf8(text))["count"]

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of each text as an array, or an empty array for null."""

        def encode_batch(texts: TextBatch) -> dict:
            ids, offsets = self.encode(texts)
            return {"ids": lists(offsets, ids.astype(np.int32))}

        return make_text_udf(encode_batch, "ids array<int>")(F.make_valid_utf8(text))[
            "ids"
        ]

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Texts must be valid UTF-8."""
        if self._tokenizer is None:
            self._load()
        if not self._by_pieces:
            strings = texts.array.cast(pa.large_string()).to_pylist()
            encoded = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), sizes_to_offsets([len(ids) for ids in encoded])

        offsets = _find_piece_offsets(texts)
        pieces = split_bytes(texts.data, offsets).dictionary_encode()
        packed_ids = list(
            map(
                self._piece_ids.__getitem__,
                pieces.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        id_batch = TextBatch(
            pa.array(packed_ids, pa.large_binary()).take(pieces.indices)
        )
        return (
            np.frombuffer(id_batch.data, np.uint32),
            id_batch.bounds[np.searchsorted(offsets, texts.bounds)] // 4,
        )

    def lengths(self, texts: TextBatch) -> np.ndarray:
        """Return the number of tokens that ``encode`` produces for each text."""
        if not self._by_pieces:
            return np.diff(self.encode(texts)[1])
        if self._tokenizer is None:
            self._load()
        offsets = _find_piece_offsets(texts)
        pieces = split_bytes(texts.data, offsets).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._piece_counts.__getitem__, unique_pieces),
            np.int64,
            len(unique_pieces),
        )
        return np.diff(
            sizes_to_offsets(counts[pieces.indices.to_numpy()])[
                np.searchsorted(offsets, texts.bounds)
            ]
        )

    def _load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._by_pieces:
            self._piece_ids = _PieceCache(
                self._tokenizer, _pack_ids, _REMEMBERED_PIECES
            )
            self._piece_counts = _PieceCache(self._tokenizer, len, _COUNTED_PIECES)


class _PieceCache(dict):
    """Cache ``transform(ids)`` per piece, tokenizing on a miss. Never evicts, as common pieces tend to come first."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        transform: Callable[[list[int]], bytes | int],
        capacity: int,
    ):
        super().__init__()
        self._summary = transform
        self._capacity = capacity
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = [
            pre_tokenize(chr(code_point))[0][0] for code_point in range(_END_OF_LATIN)
        ]

    def __missing__(self, piece: bytes) -> bytes | int:
        text = piece.decode()
        if _LATIN_WORD.fullmatch(text):
            # A single word needs no splitting, and calling the BPE model directly takes half the time.
            ids = [token.id for token in self._merge(text.translate(self._spellings))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        value = self._summary(ids)
        if len(self) < self._capacity and len(piece) <= _REMEMBERED_BYTES:
            self[piece] = value
        return value


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and config.get("normalizer") is None
        and all(token["special"] for token in config.get("added_tokens", []))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )


def _find_piece_offsets(texts: TextBatch) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are: before a space adjacent to a visible ASCII character, between a letter and punctuation, and after a
    newline between two visible characters.
    """
    data = np.frombuffer(texts.data, np.uint8)
    is_visible = texts.marks(_VISIBLE_ASCII)
    same_text = np.ones(len(data) + 1, dtype=bool)
    same_text[texts.bounds] = False
    prev_visible = is_visible[:-2]
    next_visible = is_visible[2:] & same_text[2:-1]
    is_boundary = ~same_text
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (prev_visible | next_visible)
    is_boundary[1:-1] |= texts.marks(_LETTERS)[:-1] & texts.marks(_PUNCTUATION)[1:]
    is_boundary[2:-1] |= (data[1:-1] == ord("\n")) & prev_visible & next_visible
    return np.flatnonzero(is_boundary)
