"""An FM-index (Ferragina and Manzini, 2000) over one shard. All query methods are vectorized."""

from __future__ import annotations

import numpy as np

from faultlens.llm.batches import sizes_to_offsets, mark_run_starts


class BitVector:
    """A packed bit vector that stores a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: the nodes of a level share one bit vector, with all left children first.

    It branches on the least significant bit first, so its leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the number of smaller symbols plus the symbol's rank at each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_right = level[positions] if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                is_right, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A phrase index over a sequence of positive integers. Stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        is_sampled = suffix_array % sample_every == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._size = len(symbols)
        self._greatest = symbols.max()

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each phrase in ``symbols``, by backward search."""
        invalid_prefix_sums = sizes_to_offsets(
            (symbols < 1) | (symbols > self._greatest)
        )
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.where(
            invalid_prefix_sums[starts + lengths] == invalid_prefix_sums[starts],
            self._size,
            0,
        )
        active, match_length = np.flatnonzero(high), 0
        while len(active):
            match_length += 1
            symbol = symbols[starts[active] + lengths[active] - match_length]
            low[active] = self._preceding.leaf_rank(low[active], symbol)
            high[active] = self._preceding.leaf_rank(high[active], symbol)
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF-mapping to a sampled row."""
        positions = np.empty(len(rows), dtype=np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.leaf_rank(rows[~is_sampled])
            active = active[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``symbols`` must end with a unique 0 sentinel."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(symbols.max()) + 1)
    tied_rows, prefix_length = np.arange(size), 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        sort_keys = rank[tied_suffixes] * base + rank.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(sort_keys)
        tied_suffixes = tied_suffixes[order]
        is_run_start = mark_run_starts(sort_keys[order])
        suffix_array[tied_rows] = tied_suffixes
        rank[tied_suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows.compress(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        prefix_length *= 2
    return suffix_array
