"""An adaptive context-mixing range coder for one block of token ids.

The model mixes three predictions: the running id frequencies (order 0), and the usual successors of the previous id
(order 1) and the previous two ids (order 2). Mixing weights are learned online, separately for each combination of
confidence levels. No state is shared between blocks.

A block is split into lanes that advance in lockstep and share the model. Each lane has its own range coder, so one
vectorised NumPy operation codes thousands of ids. Integer-only arithmetic makes decoding identical across platforms.

Layout, little-endian::

    "CMR1" | crc32 of the body | id count | crc32 of the ids | size of the alphabet field
    alphabet: zlib-compressed 32-bit deltas of the distinct ids | 16-bit word count per lane |
    32-bit code words, interleaved: the first word of every lane, then the second, and so on
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"CMR1"
_FRAME, _HEADER = "<4sI", "<III"
_FRAME_BYTES = struct.calcsize(_FRAME)
_HEADER_BYTES = struct.calcsize(_HEADER)
_IDS_PER_LANE = 300
_MAX_ALPHABET = 1 << 21

_WORD_BITS, _KEPT_BITS = 32, 30
_FULL_RANGE = 1 << (_WORD_BITS + _KEPT_BITS)
_LEAST_RANGE = 1 << _KEPT_BITS

_WEIGHT_BITS = 8
_ORDER2_BITS = 17
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_STATES = 1 << (2 * _CONFIDENCE_BITS + 1)
_WEIGHT_SHIFTS = np.array([[0], [_WEIGHT_BITS]], dtype=np.int32)
# When both orders predict the same symbol, the order-1 probability mass comes before the order-2 mass.
_TIE_BREAK = np.array([[0], [1]], dtype=np.int32)
# Model updates cost more than coding, so after a warm-up the model is only updated periodically.
_EAGER_STEPS = 32
_LEARNING_STRIDE = 4
_REFRESH_STEPS = 64


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids. A block may contain at most 2^21 distinct ids."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    alphabet, symbols = _dictionary_encode(ids)
    if len(alphabet) > _MAX_ALPHABET:
        raise ValueError(f"a block holds at most {_MAX_ALPHABET} different ids")
    deltas = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4").tobytes())
    body = struct.pack(_HEADER, len(ids), zlib.crc32(ids), len(deltas)) + deltas
    if len(ids):
        body += _encode_lanes(symbols, len(alphabet))
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids, verifying the checksums of both the encoded bytes and the decoded ids."""
    body = block[_FRAME_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_FRAME, block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    count, checksum, delta_bytes = struct.unpack_from(_HEADER, body)
    deltas = body[_HEADER_BYTES : _HEADER_BYTES + delta_bytes]
    payload = body[_HEADER_BYTES + delta_bytes :]
    alphabet = np.cumsum(np.frombuffer(zlib.decompress(deltas), "<u4")).astype("<u4")
    ids = (
        alphabet.take(_decode_lanes(payload, count, len(alphabet)))
        if count
        else alphabet
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's index into them. Avoids a sort when all ids are small."""
    if ids.max(initial=0) >= _MAX_ALPHABET:
        alphabet, symbols = np.unique(ids, return_inverse=True)
        return alphabet, symbols.astype(np.int32)
    indices = ids.astype(np.int64)
    is_present = np.bincount(indices) > 0
    return (
        np.flatnonzero(is_present),
        (np.cumsum(is_present, dtype=np.int32) - 1)[indices],
    )


def _compute_lane_shape(count: int) -> tuple[int, int]:
    n_lanes = -(-count // _IDS_PER_LANE)
    return n_lanes, -(-count // n_lanes)


def _encode_lanes(symbols: np.ndarray, alphabet_size: int) -> bytes:
    n_lanes, n_steps = _compute_lane_shape(len(symbols))
    padded = np.pad(symbols, (0, n_lanes * n_steps - len(symbols)), mode="edge")
    model = _ContextMixer(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, dtype=np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros((n_steps + 1) * n_lanes, dtype=np.int64)
    cursors = np.arange(n_lanes)
    for step_symbols in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        start, width = model.advance(step_symbols)
        range_size >>= model.bits
        low += range_size * start
        range_size *= width
        renorm_lanes = (range_size < _LEAST_RANGE).nonzero()[0]
        renorm_low = low[renorm_lanes]
        positions = cursors[renorm_lanes]
        words[positions], cursors[renorm_lanes] = (
            renorm_low >> _KEPT_BITS,
            positions + n_lanes,
        )
        low[renorm_lanes] = (renorm_low & (_LEAST_RANGE - 1)) << _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS

    # Flush one more word to identify a point in the final range, then propagate carries from overflowed words.
    words[cursors] = (low + _LEAST_RANGE - 1) >> _KEPT_BITS
    word_counts = cursors // n_lanes + 1
    words = words.reshape(-1, n_lanes)[: word_counts.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> _WORD_BITS
    return (
        word_counts.astype("<u2").tobytes()
        + words[np.arange(len(words))[:, None] < word_counts].astype("<u4").tobytes()
    )


def _decode_lanes(payload: bytes, count: int, alphabet_size: int) -> np.ndarray:
    n_lanes, n_steps = _compute_lane_shape(count)
    word_counts = np.frombuffer(payload, "<u2", n_lanes)
    words = np.zeros((int(word_counts.max()) + 2, n_lanes), dtype=np.uint32)
    words[1:][np.arange(len(words) - 1)[:, None] < word_counts] = np.frombuffer(
        payload, "<u4", offset=2 * n_lanes
    )
    # The coder's window is two bits narrower than two words, so realign the input by two bits.
    stream = (words[:-1] << _KEPT_BITS | words[1:] >> (_WORD_BITS - _KEPT_BITS)).astype(
        np.int64
    )

    model = _ContextMixer(alphabet_size, n_lanes)
    code = stream[0] << _WORD_BITS | stream[1]
    range_size = np.full(n_lanes, _FULL_RANGE)
    stream = stream[2:].ravel()
    cursors = np.arange(n_lanes)
    symbols = np.empty((n_steps, n_lanes), dtype=np.int32)
    for step in range(n_steps):
        range_size >>= model.bits
        symbols[step] = model.symbol_at(
            (code.view(np.uint64) // range_size.view(np.uint64)).astype(np.int32)
        )
        start, width = model.advance(symbols[step])
        code -= range_size * start
        range_size *= width
        renorm_lanes = (range_size < _LEAST_RANGE).nonzero()[0]
        positions = cursors[renorm_lanes]
        code[renorm_lanes], cursors[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | stream[positions],
            positions + n_lanes,
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    return symbols.T.ravel()[:count]


class _ContextMixer:
    """Adaptive model of each lane's next-symbol distribution, scaled to ``2 ** bits``.

    The mixture is the weighted order-0 distribution plus the order-1 and order-2 weights on their predicted symbols.
    Each context stores one successor with a saturating confidence counter: hits increment it, misses decrement it,
    and at zero the successor is replaced. Two-row arrays hold order 1 and order 2.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._order0_bits = min(
            _KEPT_BITS - _WEIGHT_BITS, max(12, alphabet_size.bit_length() + 4)
        )
        self.bits = self._order0_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, dtype=np.int64)
        self._successors = np.zeros(alphabet_size + (1 << _ORDER2_BITS), dtype=np.int32)
        # Per-state counts of which predictions were correct: neither, order 1 only, order 2 only, both.
        self._outcomes = np.tile([4, 1, 1, 0], _NUM_STATES)
        self._contexts = np.zeros((2, n_lanes), dtype=np.int64)
        self._steps = 0
        self._last = np.zeros(n_lanes, dtype=np.int32)
        self._refresh()
        self._predict()

    def symbol_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain ``points``."""
        if self._order0_symbols is None:
            self._order0_symbols = np.repeat(
                np.arange(len(self._widths), dtype=np.int32), self._widths
            )
        other_first_mask = (self._guesses[::-1] - self._guesses - _TIE_BREAK) >> 31
        offsets = (
            points
            - self._weight0 * self._starts.take(self._guesses)
            - (self._masses[::-1] & other_first_mask)
        )
        mass_below = np.minimum(offsets & ~(offsets >> 31), self._masses)
        order0_points = (points - mass_below[0] - mass_below[1]).view(
            np.uint32
        ) // self._weight0.view(np.uint32)
        return self._order0_symbols.take(order0_points)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and width, then update the model and predict the next symbols."""
        indices = symbols.astype(np.int64)
        hits = self._guesses == symbols
        mass_below = self._masses & ((self._guesses - symbols) >> 31)
        hit_mass = self._masses * hits
        start = self._weight0 * self._starts[indices] + mass_below[0] + mass_below[1]
        width = self._weight0 * self._widths[indices] + hit_mass[0] + hit_mass[1]

        self._steps += 1
        if self._steps <= _EAGER_STEPS or self._steps % _LEARNING_STRIDE == 0:
            self._learn(symbols, hits)
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        bigram_hashes = ((self._last * 0x2545F491 >> 13) + symbols) & (
            (1 << _ORDER2_BITS) - 1
        )
        self._contexts[0], self._contexts[1] = indices, bigram_hashes + len(
            self._counts
        )
        self._last = symbols
        self._predict()
        return start, width

    def _predict(self) -> None:
        self._entries = self._successors[self._contexts]
        self._guesses, self._confidences = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )
        confidence_key = self._confidences[0] << _CONFIDENCE_BITS | self._confidences[1]
        self._state = (
            confidence_key + confidence_key + (self._guesses[0] == self._guesses[1])
        ).astype(np.int64)
        weights = self._weights[self._state] >> _WEIGHT_SHIFTS & (
            (1 << _WEIGHT_BITS) - 1
        )
        self._weight0, self._masses = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << self._order0_bits

    def _learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        should_replace = self._confidences == 0
        updated = (
            self._entries
            + (hits & (self._confidences < _MAX_CONFIDENCE))
            - (~hits & ~should_replace)
        )
        self._successors.put(
            self._contexts,
            updated + ((symbols - self._guesses) << _CONFIDENCE_BITS) * should_replace,
        )
        self._counts += np.bincount(symbols, minlength=len(self._counts))
        self._outcomes += np.bincount(
            (self._state << 1 | hits[1]) << 1 | hits[0], minlength=len(self._outcomes)
        )

    def _refresh(self) -> None:
        """Rebuild the order-0 distribution and the mixing weights from the accumulated counts."""
        remaining_mass = (1 << self._order0_bits) - len(self._counts)
        self._widths = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._order0_symbols = None

        outcomes = self._outcomes.reshape(_NUM_STATES, 4).T
        weights = (
            (2 * outcomes[1:3] + outcomes[3])
            * ((1 << _WEIGHT_BITS) - 1)
            // (2 * outcomes.sum(axis=0))
        )
        self._weights = (weights << _WEIGHT_SHIFTS).sum(axis=0).astype(np.int32)
