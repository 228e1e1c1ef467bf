"""Substring deduplication: remove passages found in an earlier document, using window doubling.

A full window can only be a duplicate if all of its sub-windows are. Each full window is therefore
first represented by a short seed inside it, selected by winnowing so that adjacent windows share a
seed and duplicates select the same one. Each level aggregates the current windows over the whole
corpus. Windows found in only one document are pruned, and the rest are doubled in length, until
they reach the full length or no candidates remain.

Each level is a single aggregation that finds the earliest document for every window. The result is
sent only to that document; for the others, the absence of a result implies a duplicate. No join or
collected list is keyed by window, so even a passage in a third of all documents causes no skew: it
is combined map-side like any other.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    run_start_mask,
    list_offsets,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    to_span_lists,
    rolling_hashes,
    winnow,
)
from riskloom.llm.passes import DocumentPasses
from riskloom.llm.texts import NON_WHITESPACE_TABLE, SPANS_TYPE, TextBlock, Words

# Shorter windows repeat by chance too often to be useful for pruning.
MIN_SEED_LENGTH = 8

PROBES_SCHEMA = "half long, whole long, doc_id long, position long"
RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shortest_seed: int = MIN_SEED_LENGTH
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using two 64-bit
    fingerprints per window. Duplicates are detected on the original input. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (word indices) and ``kept_text``, which omits each removed word
    and its trailing whitespace and is otherwise unchanged.

    Null, empty and short texts are preserved, as are repeats within one document. Rows with a null id
    are left unchanged and excluded from matching. Rows sharing an id count as one document: duplicate
    rows get identical results, and if their texts differ, what is kept in one is kept in the others.
    """
    lengths = window_lengths(window, shortest_seed)
    passes = DocumentPasses.over(docs)
    for length in lengths:
        windows = (
            passes.emit(partial(_build_probes, lengths), PROBES_SCHEMA)
            .groupBy("half", "whole")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.min_by("position", "doc_id").alias("finding"),
            )
        )
        passes = passes.told(
            windows if length == window else windows.where("doc_id = last_doc_id")
        )
    deduped = passes.finish(partial(_remove_duplicate_spans, lengths), RESULT_SCHEMA)
    return deduped.withColumn(
        "kept_text",
        F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string")),
    )


def window_lengths(window: int, shortest_seed: int) -> list[int]:
    """Return the window length for each level, doubling up to ``window``, e.g. 13, 25 and 50."""
    half = (window + 1) // 2
    return (
        [*window_lengths(half, shortest_seed), window]
        if shortest_seed <= half < window
        else [window]
    )


@dataclass(frozen=True)
class _Candidates:
    """Candidate duplicate windows, each with its current sub-window's start and the hash of the half it extends."""

    words: Words
    hashes: np.ndarray
    lengths: list[int]
    full: np.ndarray
    current: np.ndarray
    half: np.ndarray

    @classmethod
    def after(
        cls, block: TextBlock, lengths: list[int], cleared: tuple[pa.ListArray, ...]
    ) -> "_Candidates":
        """Select a seed for every full window, then replay the completed levels from ``cleared``."""
        words = Words.of(block, NON_WHITESPACE_TABLE)
        hashes = words.hashes()
        full_starts = words.window_starts(lengths[-1])
        seeds = winnow(
            rolling_hashes(hashes, lengths[0]), lengths[-1] - lengths[0] + 1
        )[full_starts]
        candidates = cls(
            words,
            hashes,
            lengths,
            full_starts,
            seeds,
            np.zeros(len(full_starts), np.uint64),
        )
        for positions in cleared:
            candidates = candidates._doubled(positions)
        return candidates

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group identical current windows within each document.

        Returns each candidate's group id, and each group's first candidate index and window hash.
        """
        is_new_start = run_start_mask(self.current)
        starts = self.current[is_new_start]
        window_hashes = rolling_hashes(self.hashes, self.lengths[0])[starts]
        group_ids, _ = pd.factorize(
            window_hashes
            + mix64(parent_indices_at(self.words.offsets, starts).view(np.uint64))
        )
        is_first = run_start_mask(np.maximum.accumulate(group_ids))
        return (
            group_ids[np.cumsum(is_new_start) - 1],
            np.flatnonzero(is_new_start)[is_first],
            window_hashes[is_first],
        )

    def _doubled(self, cleared: pa.ListArray) -> "_Candidates":
        """Prune the windows in ``cleared`` and extend the rest to the right, or to the left if there is no room."""
        group_ids, first_idx, window_hashes = self.distinct()
        doc_idx = parent_indices(list_offsets(cleared))
        positions = cleared.flatten().to_numpy()
        is_pruned = np.zeros(len(self.hashes), bool)
        is_pruned[
            (self.words.offsets[doc_idx] + positions)[
                positions < self.words.counts[doc_idx]
            ]
        ] = True
        remaining = np.flatnonzero(~is_pruned[self.current[first_idx]][group_ids])
        full_starts = self.full[remaining]
        starts = self.current[remaining]
        lengths = self.lengths[1:]
        if lengths:
            left_starts = np.maximum(starts + self.lengths[0] - lengths[0], full_starts)
            starts = np.where(
                starts + lengths[0] <= full_starts + lengths[-1], starts, left_starts
            )
        # Only a full window is guaranteed to be extended from the same half at every occurrence.
        half_hashes = window_hashes[group_ids[remaining]] * (len(lengths) == 1)
        return _Candidates(
            self.words, self.hashes, lengths, full_starts, starts, half_hashes
        )


def _build_probes(
    lengths: list[int], block: TextBlock, doc_ids: np.ndarray, *cleared: pa.ListArray
) -> list:
    candidates = _Candidates.after(block, lengths, cleared)
    _, first_idx, window_hashes = candidates.distinct()
    starts = candidates.current[first_idx]
    offsets = candidates.words.offsets
    doc_idx = parent_indices_at(offsets, starts)
    half_hashes = candidates.half[first_idx]
    return [
        half_hashes.view(np.int64),
        window_hashes.view(np.int64),
        doc_ids[doc_idx],
        starts - offsets[doc_idx],
    ]


def _remove_duplicate_spans(
    lengths: list[int], block: TextBlock, has_id: pa.Array, *cleared: pa.ListArray
) -> list:
    candidates = _Candidates.after(block, lengths, cleared)
    words = candidates.words
    duplicate_starts = candidates.full
    duplicate_starts = duplicate_starts[
        np.asarray(has_id)[parent_indices_at(words.offsets, duplicate_starts)]
    ]
    span_starts, span_ends = merge_spans(
        duplicate_starts, duplicate_starts + lengths[-1], words.offsets
    )
    n_removed = np.diff(
        lengths_to_offsets(span_ends - span_starts)[
            np.searchsorted(span_starts, words.offsets)
        ]
    )
    next_word_starts = np.append(words.starts, len(block.data))[span_ends]
    byte_ends = np.minimum(
        next_word_starts,
        block.offsets[parent_indices_at(words.offsets, span_starts) + 1],
    )
    deduped = block.without(words.starts[span_starts], byte_ends)
    return [
        words.counts,
        n_removed,
        to_span_lists(span_starts, span_ends, words.offsets),
        deduped.to_arrow(),
    ]
