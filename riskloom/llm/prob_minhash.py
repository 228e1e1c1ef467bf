"""Weighted word shingles, their ProbMinHash signatures (Ertl, 2020) and their exact similarity."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
)
from riskloom.llm.texts import NON_WHITESPACE_TABLE, TextBlock, Words

# When few shingles remain active, each samples several arrivals per step, totaling about this many.
_ARRIVALS_PER_STEP = 32_768


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text in a block, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, width: int) -> "Shingles":
        """Shingle ASCII-lowercased, whitespace-delimited words. Fewer than ``width`` words are padded to one shingle."""
        words = Words.of(block.lower(), NON_WHITESPACE_TABLE)
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        padded_offsets = lengths_to_offsets(padded_counts)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()

        counts = np.maximum(padded_counts - width + 1, 0)
        hashes = mix64(
            rolling_hashes(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
        )
        offsets = lengths_to_offsets(counts)
        codes, _ = pd.factorize(hashes + parent_indices(offsets).view(np.uint64))
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
        return cls(
            hashes[first_indices],
            np.bincount(codes),
            np.searchsorted(first_indices, offsets),
        )

    def of_text(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's sorted shingle hashes and their weights."""
        text_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        order = np.argsort(self.hashes[text_slice])
        return self.hashes[text_slice][order], self.weights[text_slice][order]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature row per text, where each slot holds 16 hash bits of its earliest-arriving shingle.

        Each shingle is a Poisson process, seeded by its hash, with its weight as the rate and a random
        slot for each arrival. Sampling stops once its arrival time passes the largest slot minimum for
        its text. The probability that two texts match in a slot is the probability Jaccard of their weights.
        """
        min_arrivals = np.full(
            (len(self.offsets) - 1, num_slots), np.iinfo(np.uint64).max, np.uint64
        )
        hashes = self.hashes
        weights = self.weights
        text_indices = parent_indices(self.offsets)
        elapsed, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            batch_size = int(
                np.clip(_ARRIVALS_PER_STEP // len(hashes), 1, num_drawn + 1)
            )
            random_bits = mix64(
                hashes
                + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                    :, None
                ]
                * np.uint64(GOLDEN_RATIO_64)
            )
            intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
            intervals[0] += elapsed
            times = np.cumsum(intervals, axis=0) if batch_size > 1 else intervals
            # Positive floats sort like their bit patterns, so a single minimum finds both the time and its shingle.
            arrivals = (times / weights).view(np.uint64) >> 16 << 16 | hashes & 0xFFFF
            slot = ((random_bits & 0xFFFFFFFF) * num_slots >> 32).view(np.int64)
            np.minimum.at(
                min_arrivals.ravel(),
                (text_indices * num_slots + slot).ravel(),
                arrivals.ravel(),
            )
            active = np.flatnonzero(
                arrivals[-1] < min_arrivals.max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            weights = weights[active]
            text_indices = text_indices[active]
            elapsed = times[-1, active]
            num_drawn += batch_size
        return min_arrivals.astype("<u2")


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]))`` over all ``j``.

    With equal weights this is the standard Jaccard index. After sorting by ``x / y``, each maximum is
    its second term before ``i`` and its first from ``i`` onward, so prefix sums give all denominators.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    if not len(right_hashes):
        return 0.0
    positions = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = left_weights.sum() - np.cumsum(x) + x
    y_prefix_sums = right_weights.sum() - y.sum() + np.cumsum(y) - y
    return round(float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y))), 12)
