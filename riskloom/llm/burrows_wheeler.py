"""The Burrows-Wheeler transform (BWT) of a single shard, with vectorized rank queries."""

import numpy as np

from riskloom.llm.arrays import run_start_mask, lengths_to_offsets, sort_with_indices

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end with a unique 0 sentinel.

    Each iteration re-sorts only the suffixes whose ranks are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(max((63 - size.bit_length()) // symbol_bits, 1), size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]

    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    rows = tied_suffixes = np.arange(size)
    while len(rows):
        keys, order = sort_with_indices(keys)
        suffixes[rows] = tied_suffixes = tied_suffixes[order]
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        rank[tied_suffixes] = group_ranks
        tied_indices = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows = rows[tied_indices]
        tied_suffixes = tied_suffixes[tied_indices]
        keys = group_ranks[tied_indices] * size + rank[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A packed bit vector supporting rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            (packed, np.zeros(8 - len(packed) % 8, np.uint8))
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & _LOW_BIT_MASKS[positions & 63]
        )

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position, following its bit in ``bits``, to the next level, where zeros precede ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A Burrows-Wheeler transform stored as one bit vector per level (the wavelet matrix layout).

    Levels partition by the least significant bit first, so the symbols end up stably sorted. Descending from
    row ``i`` along symbol ``c`` therefore ends at ``C[c] + rank(c, i)``, where ``C[c]`` counts the symbols
    smaller than ``c``. This is one step of backward search.
    """

    def __init__(self, bwt: np.ndarray):
        self._levels = []
        for level in range(int(bwt.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(BitVector(bits))
            bwt = np.concatenate((bwt.compress(~bits), bwt.compress(bits)))

    def extend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Apply one backward search step to the interval bounds, prepending ``symbols`` to their patterns."""
        for level, bit_vector in enumerate(self._levels):
            rows = bit_vector.descend(rows, symbols >> level & 1)
        return rows

    def previous(self, rows: np.ndarray) -> np.ndarray:
        """Return the rows of the suffixes that start one symbol earlier (the LF mapping)."""
        for bit_vector in self._levels:
            rows = bit_vector.descend(rows, bit_vector.is_set(rows))
        return rows

    def extensions(self, intervals: np.ndarray) -> np.ndarray:
        """Return all non-empty one-symbol left extensions of ``intervals``, a ``(2, n)`` array of starts and ends."""
        for bit_vector in self._levels:
            ones = bit_vector.rank(intervals)
            intervals = np.concatenate(
                (intervals - ones, ones + bit_vector.zeros), axis=1
            )
            intervals = intervals.compress(intervals[0] < intervals[1], axis=1)
        return intervals
