"""Detect benchmark contamination in training documents with an FM-index per shard.

Each task indexes the words of its own documents, a few megabytes at a time. It then runs a batched
backward search for all benchmark phrases, locates the matches from a sampled suffix array, and
merges overlapping matches into removal spans. Documents are searched within their input
partitions, so duplicates and hot sources do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    list_offsets,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    to_span_lists,
)
from riskloom.llm.burrows_wheeler import BitVector, WaveletTree, suffix_array
from riskloom.llm.texts import (
    NON_PUNCTUATION_TABLE,
    SPANS_TYPE,
    TextBlock,
    Words,
    columns_except,
    with_block_columns,
)
from riskloom.storage.scratch import materialize

SHARD_BYTES = 2 * 1024**2
SAMPLE_EVERY = 16

# How much benchmark text is sent to the executors at once.
BENCHMARK_BLOCK_BYTES = 8 * 1024**2

HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)

_END, _SEPARATOR, _FIRST_WORD = 0, 1, 2


class FMIndex:
    """A word-level FM-index. Positions are word offsets, including a separator after each document."""

    def __init__(self, words: Words):
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _SEPARATOR
        )
        symbols = np.append(symbols, np.int32(_END))
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_EVERY == 0
        self._tree = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._size = len(symbols)

    def symbols_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each distinct word to its symbol in this shard, or -1 if the word is absent."""
        indices = pc.index_in(self._vocabulary, vocabulary).fill_null(-1).to_numpy()
        symbols = np.full(len(vocabulary), -1)
        symbols[indices[indices >= 0]] = np.flatnonzero(indices >= 0) + _FIRST_WORD
        return symbols

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array interval of each phrase ``symbols[start:end]``, empty if it has no match."""
        intervals = np.tile([[0], [self._size]], len(starts))
        pending = np.arange(len(starts))
        cursors = ends - 1
        while len(pending):
            narrowed = self._tree.extend(intervals[:, pending], symbols[cursors]) * (
                symbols[cursors] >= 0
            )
            intervals[:, pending] = narrowed
            is_active = (narrowed[0] < narrowed[1]) & (cursors > starts[pending])
            pending = pending[is_active]
            cursors = cursors[is_active] - 1
        return intervals

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the position of each row's suffix by LF-mapping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            is_sampled = self._sampled.is_set(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.previous(rows[~is_sampled])
        return positions


@dataclass(frozen=True)
class Phrases:
    """Distinct benchmark word n-grams, stored as spans of ``words``, and the items that contain each."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "Phrases":
        benchmark = benchmark.sort_by("item_id")
        words = Words.of(
            TextBlock.of(benchmark["text"].combine_chunks()).lower(),
            NON_PUNCTUATION_TABLE,
        )
        encoded = words.to_arrow().dictionary_encode()
        ids = benchmark["item_id"].combine_chunks()
        codes = encoded.indices.to_numpy()
        ids = ids.dictionary_encode(null_encoding="encode")

        widths = np.minimum(words.counts, window)
        ngram_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        widths = np.repeat(widths, ngram_counts)
        ngrams = TextBlock(
            codes[concat_ranges(starts, widths)].view(np.uint8),
            lengths_to_offsets(widths) * codes.itemsize,
        )
        phrase_idx = ngrams.to_arrow().dictionary_encode().indices.to_numpy()

        order = np.argsort(phrase_idx)
        item_offsets = lengths_to_offsets(np.bincount(phrase_idx))
        first_idx = order[item_offsets[:-1]]
        items = np.repeat(ids.indices.to_numpy(), ngram_counts)[order]
        ends = starts[first_idx] + widths[first_idx]
        return cls(
            encoded.dictionary,
            codes,
            starts[first_idx],
            ends,
            item_offsets,
            items,
            ids.dictionary,
        )

    def items_by_document(
        self, phrase_idx: np.ndarray, doc_idx: np.ndarray, num_docs: int
    ) -> pa.ListArray:
        """Return the distinct item ids per document, given matching phrase and document indices."""
        doc_idx, phrase_idx = np.unique(np.stack((doc_idx, phrase_idx)), axis=1)
        counts = np.diff(self.item_offsets)[phrase_idx]
        item_idx = self.items[concat_ranges(self.item_offsets[phrase_idx], counts)]
        doc_idx, item_idx = np.unique(
            np.stack((np.repeat(doc_idx, counts), item_idx)), axis=1
        )
        return to_list_array(
            np.searchsorted(doc_idx, np.arange(num_docs + 1)),
            self.item_ids.take(item_idx),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of each ``text`` that match an n-gram from a benchmark ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
    n-gram is ``window`` consecutive words of an item, or all of a shorter item. The result adds
    ``n_words``, ``n_hit``, ``hit_spans`` (merged, as UTF-8 byte offsets), ``item_ids`` (sorted as
    strings) and ``contaminated``, which is true if at least one word in ``words_per_hit`` matches.

    Null and empty texts have no words: such a document is clean and such an item matches nothing.
    Rows are evaluated independently, so duplicates get identical results. Item ids are deduplicated,
    and an item with a null id counts for hits but is not listed. The benchmark is sized and sent to
    executors in blocks of about ``block_bytes``; each extra block adds a pass over the documents.
    """

    def search(df: DataFrame, items: pa.Table) -> DataFrame:
        search_shard = partial(_search_shard, Phrases.of(items, window))
        return with_block_columns(
            df,
            search_shard,
            HITS_SCHEMA,
            ["text", "hit_spans", "item_ids"],
            SHARD_BYTES,
        )

    docs = docs.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    first_block = next(blocks)
    if other_block_hits := [_materialize_hits(search(docs, items)) for items in blocks]:
        docs = _with_hits(docs, reduce(DataFrame.union, other_block_hits))
    annotated = search(docs, first_block)
    hit_count = F.col("n_hit")
    return annotated.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (hit_count > 0)
            & (hit_count * words_per_hit >= F.col("n_words")),
        }
    )


def remove_contaminated_spans(annotated: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` from each ``text``, keeping the rest of the document.

    A null text becomes an empty string.
    """

    def remove_spans(block: TextBlock, spans: pa.ListArray) -> list[pa.Array]:
        return [block.without(*_to_block_spans(block, spans)).to_arrow()]

    cleaned = with_block_columns(
        annotated, remove_spans, "text binary", ["text", "hit_spans"]
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).distinct().toArrow()


def _materialize_hits(annotated: DataFrame) -> DataFrame:
    hits = annotated.filter("n_hit > 0").select(
        F.sha2("text", 256).alias("digest"), "hit_spans", "item_ids"
    )
    return materialize(hits.distinct())


def _with_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Join existing hits to documents by text digest. ``hits`` has at most one row per text and block."""
    names = ("hit_spans", "item_ids")
    hits = materialize(
        hits.groupBy("digest").agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in names)
        )
    )
    keyed = docs.select(
        F.sha2("text", 256).alias("digest"),
        F.struct(*columns_except(docs, names)).alias("row"),
    )
    return keyed.join(hits, "digest", "left").select(
        "row.*", *(F.nvl(name, F.array()).alias(name) for name in names)
    )


def _search_shard(
    phrases: Phrases, block: TextBlock, spans: pa.ListArray, item_ids: pa.ListArray
) -> list:
    """Merge one benchmark block's hits with the spans and item ids from other blocks."""
    words = Words.of(block.lower(), NON_PUNCTUATION_TABLE)
    index = FMIndex(words)
    symbols = index.symbols_of(phrases.vocabulary)[phrases.words]
    low, high = index.search(symbols, phrases.starts, phrases.ends)
    phrase_idx = parent_indices(lengths_to_offsets(high - low))
    positions = index.locate(concat_ranges(low, high - low))
    doc_idx = parent_indices_at(words.offsets + np.arange(len(block) + 1), positions)
    match_starts = positions - doc_idx

    existing_starts, existing_ends = np.searchsorted(
        words.starts, _to_block_spans(block, spans)
    )
    starts, ends = merge_spans(
        np.concatenate((existing_starts, match_starts)),
        np.concatenate(
            (existing_ends, match_starts + (phrases.ends - phrases.starts)[phrase_idx])
        ),
        words.offsets,
    )
    hit_counts = np.diff(
        lengths_to_offsets(ends - starts)[np.searchsorted(starts, words.offsets)]
    )
    new_ids = phrases.items_by_document(phrase_idx, doc_idx, len(block))
    all_ids = [
        old + new
        for old, new in zip(item_ids.to_pylist(), new_ids.to_pylist(), strict=True)
    ]
    byte_spans = to_span_lists(
        words.starts[starts], words.ends[ends - 1], block.offsets
    )
    return [
        words.counts,
        hit_counts,
        byte_spans,
        pa.array(all_ids, pa.list_(pa.string())),
    ]


def _to_block_spans(block: TextBlock, spans: pa.ListArray) -> np.ndarray:
    """Convert per-document byte spans to start and end offsets relative to the block."""
    doc_offsets = block.offsets[parent_indices(list_offsets(spans))]
    return np.stack(
        [doc_offsets + bound.to_numpy() for bound in spans.flatten().flatten()]
    )
