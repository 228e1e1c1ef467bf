"""Suffix-based deduplication: remove byte strings of a minimum length that repeat anywhere in the corpus.

Duplicates are found using the Burrows-Wheeler transform of each shard. Suffix intervals are extended
backwards breadth first (Beller, Gog, Ohlebusch and Schnattinger, 2013): level ``k`` finds exactly
the adjacent suffixes whose longest common prefix (LCP) is ``k`` bytes. The search stops at the
minimum length, so adjacent suffixes with no LCP assigned by then start with the same window.

Shards are processed independently, so identical windows must first be co-located. A window's anchor
(minimizer) is the minimum hash of its shorter substrings, and consecutive windows with the same
anchor form a segment. Identical windows have the same anchor, so partitioning segments by anchor
misses no duplicates. A segment with a unique anchor cannot contain duplicates and is not shuffled,
and identical segments are collapsed into one row with a copy count. Segments with a skewed anchor,
one shared by too many segments, are split again using longer anchors until every anchor fits a shard.

Every step reports the unique windows, since each belongs to exactly one document. All other windows
are then removed from that document. The occurrences of a frequent passage are never collected.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    list_offsets,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_offsets,
    sliding_min,
    to_span_lists,
    rolling_hashes,
)
from riskloom.llm.burrows_wheeler import WaveletTree, suffix_array
from riskloom.llm.groups import map_groups
from riskloom.llm.passes import DocumentPasses
from riskloom.llm.texts import SPANS_TYPE, TextBlock, map_blocks
from riskloom.storage.scratch import materialize, materialize_and_release

SHARD_BYTES = 1024**2
SEGMENTS_PER_ANCHOR = 1024

# Long runs of the same anchor, as in periodic text, are split into segments of this many windows.
SEGMENT_WINDOWS = 1024

# A span of window starts is packed into one long: start in the upper 32 bits, end in the lower 32.
ANCHORS_SCHEMA = "anchor long, copies long, doc_id long, finding long"
SEGMENTS_SCHEMA = (
    "anchor long, bytes binary, recurs boolean, copies long, doc_id long, start long"
)
RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)

_BLOCK_BYTES = 64 * 1024
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_length`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within one document; matches never
    cross document boundaries. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes``,
    which is binary because a removal may split a multi-byte character.

    Null, empty and short texts have nothing removed. Duplicate rows count as separate occurrences, so
    the text is removed from all of them. Rows with a null id are left unchanged and excluded from
    matching. If different texts share an id, what is kept in one is kept in the others.
    ``segments_per_anchor`` limits shard size and does not affect the result.
    """
    lengths = anchor_lengths(min_length)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    anchors = map_blocks(
        texts,
        partial(_extract_anchors, min_length, lengths[0]),
        ANCHORS_SCHEMA,
        _BLOCK_BYTES,
    )
    is_unique = F.col("copies") == 1
    is_skewed = F.col("copies") > segments_per_anchor
    unique_or_skewed = _sum_copies_by_key(anchors, "anchor").filter(
        is_unique | is_skewed
    )
    unique_or_skewed = materialize_and_release(
        unique_or_skewed.withColumn("anchor", F.when(is_skewed, F.col("anchor")))
    )
    unique_dfs = [unique_or_skewed.filter(is_unique)]
    skewed = unique_or_skewed.filter(is_skewed)

    passes = DocumentPasses.over(docs)
    segments = passes.told(unique_dfs[0]).emit(
        partial(_extract_unresolved_segments, min_length, lengths[0]), SEGMENTS_SCHEMA
    )
    for next_length in [*lengths[1:], None]:
        skewed = materialize(
            skewed.filter(F.lit(next_length is not None)).select(
                "anchor", F.lit(True).alias("crowded")
            )
        )
        result = _resolve_segments(
            _sum_copies_by_key(segments, "anchor", "bytes").join(
                skewed, "anchor", "left"
            ),
            min_length,
            next_length,
        )
        unique_dfs.append(result.dropna(subset="finding"))
        if skewed.isEmpty():
            break
        segments = result.dropna(subset="bytes").drop("finding")
        segment_counts = segments.groupBy("anchor").agg(
            F.count_distinct(F.xxhash64("bytes")).alias("segments")
        )
        skewed = segment_counts.filter(F.col("segments") > segments_per_anchor)
    unique_spans = reduce(
        DataFrame.union, (df.select("doc_id", "finding") for df in unique_dfs)
    )
    return passes.told(unique_spans).finish(
        partial(_remove_duplicate_spans, min_length), RESULT_SCHEMA
    )


def anchor_lengths(min_length: int) -> list[int]:
    """Return anchor lengths from a quarter of the window to its full length, dividing the gap by four each step."""
    lengths = [max(min_length // 4, 1)]
    while lengths[-1] < min_length:
        lengths.append(min_length - (min_length - lengths[-1]) // 4)
    return lengths


def build_lcp_array(tree: WaveletTree, size: int, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``."""
    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    intervals = np.array([[0], [size]])
    for length in range(limit):
        intervals = tree.extensions(intervals)
        intervals = intervals.compress(lcp[intervals[1]] == limit, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp[:size]


def _sum_copies_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. Other columns take their minimum, which preserves them for single-copy keys."""
    other_aggs = [
        F.min(name).alias(name)
        for name in rows.columns
        if name not in (*keys, "copies")
    ]
    return rows.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _resolve_segments(
    segments: DataFrame, min_length: int, next_anchor_length: int | None
) -> DataFrame:
    """Find each segment's unique windows, or split it using a longer anchor if its anchor is skewed."""

    def resolve_shard(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[list]:
        is_skewed = np.asarray(rows["crowded"].is_valid())
        anchor_repeats = np.asarray(rows["recurs"])
        is_single_copy = (rows["copies"].to_numpy() == 1) & ~is_skewed
        group_idx = parent_indices(offsets)
        is_unique = (
            is_single_copy & ~anchor_repeats & (np.diff(offsets) == 1)[group_idx]
        )
        is_unresolved = np.logical_or.reduceat(
            is_single_copy & ~is_unique, offsets[:-1]
        )[group_idx]
        if is_skewed.any():
            subsegments = _split_into_segments(
                rows.filter(is_skewed), min_length, next_anchor_length
            )
            yield [*subsegments, pa.nulls(len(subsegments[0]), pa.int64())]
        for find_windows, mask in (
            (_all_windows, is_unique),
            (_find_unique_windows, is_unresolved),
        ):
            if mask.any():
                doc_ids, packed_spans = find_windows(rows.filter(mask), min_length)
                null_columns = {
                    name: pa.nulls(len(packed_spans), rows[name].type)
                    for name in column_names
                }
                yield [*(null_columns | {"doc_id": doc_ids}).values(), packed_spans]

    column_names = StructType.fromDDL(SEGMENTS_SCHEMA).names
    salted = segments.withColumn(
        "salt", F.when(F.col("crowded"), F.xxhash64("bytes")).otherwise(0)
    )
    result = map_groups(
        salted,
        ["anchor", "salt"],
        resolve_shard,
        f"{SEGMENTS_SCHEMA}, finding long",
        SHARD_BYTES,
    )
    return materialize_and_release(result)


def _find_segments(
    block: TextBlock, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, its span of window starts, and whether the anchor repeats in its text."""
    hashes_per_window = min_length - anchor_length + 1
    hashes = rolling_hashes(_BYTE_HASHES.take(block.data), anchor_length)
    anchors = sliding_min(hashes, hashes_per_window)

    valid_starts, valid_ends = _window_start_spans(block, min_length)
    boundaries = np.unique(
        np.concatenate((run_offsets(run_start_mask(anchors)), valid_starts, valid_ends))
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    is_valid = (
        np.searchsorted(
            np.column_stack((valid_starts, valid_ends)).ravel(), starts, "right"
        )
        % 2
        == 1
    )
    n_segments = -((starts - ends) // SEGMENT_WINDOWS) * is_valid
    starts = np.repeat(starts, n_segments) + SEGMENT_WINDOWS * concat_ranges(
        0, n_segments
    )
    ends = np.minimum(np.repeat(ends, n_segments), starts + SEGMENT_WINDOWS)

    # The only sign of duplicate windows within one segment is a second occurrence of the anchor hash.
    candidates = np.flatnonzero(hashes <= anchors.max(initial=0))
    sorted_keys = np.sort(
        hashes[candidates]
        + mix64(parent_indices_at(block.offsets, candidates).view(np.uint64))
    )
    segment_keys = anchors[starts] + mix64(
        parent_indices_at(block.offsets, starts).view(np.uint64)
    )
    return (
        anchors[starts].view(np.int64),
        starts,
        ends,
        np.isin(segment_keys, sorted_keys[~run_start_mask(sorted_keys)]),
    )


def _window_start_spans(
    block: TextBlock, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span of valid window starts for each text of at least ``min_length`` bytes."""
    long_enough = np.diff(block.offsets) >= min_length
    return (
        block.offsets[:-1][long_enough],
        block.offsets[1:][long_enough] - min_length + 1,
    )


def _extract_anchors(
    min_length: int, anchor_length: int, block: TextBlock, rows: pa.RecordBatch
) -> list:
    anchors, starts, ends, anchor_repeats = _find_segments(
        block, min_length, anchor_length
    )
    doc_idx = parent_indices_at(block.offsets, starts)
    packed_spans = _pack_spans(
        starts - block.offsets[doc_idx], ends - block.offsets[doc_idx]
    )
    return [
        anchors,
        1 + anchor_repeats,
        rows["doc_id"].to_numpy()[doc_idx],
        packed_spans,
    ]


def _extract_unresolved_segments(
    min_length: int,
    anchor_length: int,
    block: TextBlock,
    doc_ids: np.ndarray,
    unique: pa.ListArray,
) -> list:
    """Return segments for the text spans not yet known to be unique."""
    starts, ends = _remaining_windows(block, min_length, unique)
    doc_idx = parent_indices_at(block.offsets, starts)
    text_spans = {
        "bytes": _extract_substrings(block, starts, ends + min_length - 1),
        "copies": np.ones(len(starts), np.int64),
        "doc_id": doc_ids[doc_idx],
        "start": starts - block.offsets[doc_idx],
    }
    return _split_into_segments(pa.record_batch(text_spans), min_length, anchor_length)


def _split_into_segments(
    text_spans: pa.RecordBatch, min_length: int, anchor_length: int
) -> list:
    block = TextBlock.of(text_spans["bytes"])
    anchors, starts, ends, anchor_repeats = _find_segments(
        block, min_length, anchor_length
    )
    span_idx = parent_indices_at(block.offsets, starts)
    copies, doc_ids, span_starts = (
        text_spans[name].to_numpy()[span_idx] for name in ("copies", "doc_id", "start")
    )
    content = _extract_substrings(block, starts, ends + min_length - 1)
    return [
        anchors,
        content,
        anchor_repeats,
        copies,
        doc_ids,
        span_starts + starts - block.offsets[span_idx],
    ]


def _all_windows(
    segments: pa.RecordBatch, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = segments["start"].to_numpy()
    sizes = np.diff(TextBlock.of(segments["bytes"]).offsets)
    return segments["doc_id"].to_numpy(), _pack_spans(
        starts, starts + sizes - min_length + 1
    )


def _find_unique_windows(
    segments: pa.RecordBatch, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index a shard and find the windows that occur exactly once, accounting for segment copy counts."""
    block = TextBlock.of(segments["bytes"])
    alphabet = (np.cumsum(np.bincount(block.data) > 0) - 1 + _FIRST_BYTE).astype(
        np.uint16
    )
    symbols = np.append(
        np.insert(alphabet[block.data], block.offsets[1:], _SEPARATOR), np.uint16(_END)
    )
    suffixes = suffix_array(symbols)
    matches_previous = (
        build_lcp_array(WaveletTree(symbols[suffixes - 1]), len(symbols), min_length)
        == min_length
    )

    offsets = block.offsets + np.arange(len(block) + 1)
    is_single_copy = segments["copies"].to_numpy() == 1
    is_unique = spans_to_mask(
        offsets[:-1][is_single_copy],
        offsets[1:][is_single_copy] - min_length,
        len(symbols),
    )
    is_unique[suffixes[matches_previous | np.append(matches_previous[1:], False)]] = (
        False
    )

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    segment_idx = parent_indices_at(offsets, starts)
    shift = segments["start"].to_numpy()[segment_idx] - offsets[segment_idx]
    return segments["doc_id"].to_numpy()[segment_idx], _pack_spans(
        starts + shift, ends + shift
    )


def _remove_duplicate_spans(
    min_length: int, block: TextBlock, has_id: pa.Array, unique: pa.ListArray
) -> list:
    span_starts, span_ends = _remaining_windows(block, min_length, unique)
    span_has_id = np.asarray(has_id)[parent_indices_at(block.offsets, span_starts)]
    starts, ends = merge_spans(
        span_starts[span_has_id], span_ends[span_has_id] + min_length - 1, block.offsets
    )
    deduped = block.without(starts, ends)
    sizes = np.diff(block.offsets)
    return [
        sizes,
        sizes - np.diff(deduped.offsets),
        to_span_lists(starts, ends, block.offsets),
        deduped.to_arrow(),
    ]


def _remaining_windows(
    block: TextBlock, min_length: int, unique: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of window starts not covered by ``unique``."""
    doc_idx = parent_indices(list_offsets(unique))
    packed = unique.flatten().to_numpy()
    ends = block.offsets[1:]
    unique_spans = np.minimum(
        np.stack((packed >> 32, packed & 0xFFFFFFFF)) + block.offsets[doc_idx],
        ends[doc_idx],
    )
    tail_spans = np.stack((np.maximum(ends - min_length + 1, block.offsets[:-1]), ends))
    starts, ends = np.sort(
        np.concatenate(([[0], [0]], tail_spans, unique_spans), axis=1)
    )
    has_gap = starts[1:] > ends[:-1]
    return ends[:-1][has_gap], starts[1:][has_gap]


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << 32 | ends


def _extract_substrings(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return TextBlock(
        block.data[concat_ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    ).to_arrow()
