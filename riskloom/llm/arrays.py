"""NumPy helpers for ragged arrays stored as flat values and offsets, as in Arrow's list layout."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each sequence and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = run_start_mask(parent_indices_at(offsets, starts))
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[run_offsets(is_span_start)[1:] - 1]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the elements covered by the spans, which must be sorted and non-overlapping."""
    boundaries = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers and return the sorted keys with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Pack the index into the low bits, since a plain sort is several times faster than argsort.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window by recursively combining half-size windows."""
    if window_size == 1 or len(hashes) < window_size:
        return hashes[: max(len(hashes) - window_size + 1, 0)]
    suffix_size = 1 if window_size % 2 else window_size // 2
    prefix_hashes = rolling_hashes(hashes, window_size - suffix_size)
    combined = prefix_hashes[:-suffix_size] * np.uint64(
        pow(GOLDEN_RATIO_64, suffix_size, 2**64)
    )
    combined += (hashes if window_size % 2 else prefix_hashes)[
        window_size - suffix_size :
    ]
    return combined


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window, comparing the upper 32 bits.

    The selection depends only on the window, so identical passages get the same fingerprints at any offset.
    """
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_min(packed, window_size) & 0xFFFFFFFF).astype(np.int64)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``column.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a 2D array with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans into one list per sequence, with positions relative to the sequence start."""
    base_offsets = offsets[parent_indices_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(np.searchsorted(starts, offsets), spans)
