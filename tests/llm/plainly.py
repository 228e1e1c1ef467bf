"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def folded_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def compute_contamination(
    texts, benchmark, width: int = 13
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := tuple(folded_words(text)):
            for ngram in sliding_windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for words in map(tuple, map(folded_words, texts)):
        matched_indices, matched_ids = set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_indices.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                len(matched_indices),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return results


def remove_duplicate_spans(rows, width: int = 50) -> list[list[bytes]]:
    """Return each document's words after removing n-grams that also occur in a document with a lower id."""
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in sliding_windows(tuple(split_words(text)), width):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words, duplicate_indices = tuple(split_words(text)), set()
        for start, ngram in enumerate(sliding_windows(words, width)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                duplicate_indices.update(range(start, start + width))
        results.append(
            [word for index, word in enumerate(words) if index not in duplicate_indices]
        )
    return results


def kept_bytes(rows, width: int = 200) -> list[tuple[bytes, int]]:
    """Remove byte windows that occur more than once; return each document's remaining bytes and removed span count."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window
        for doc_id, data in texts
        if doc_id is not None
        for window in sliding_windows(data, width)
    )
    results = []
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if doc_id is not None and counts[window] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((remaining, len(re.findall(b"\1+", duplicate_mask))))
    return results


def shingles(text: str | None, width: int = 5) -> Counter:
    words = tuple(word.lower() for word in split_words(text))
    return Counter(sliding_windows(words, min(width, len(words))) if words else ())


def probability_jaccard(x: Counter, y: Counter) -> float:
    pair_counts = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi) for (xj, yj), count_j in pair_counts.items()
        )
        for (xi, yi), count_i in pair_counts.items()
        if xi and yi
    )


def near_duplicate_classes(rows, threshold: float = 0.8) -> dict[int, int]:
    docs = [(doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None]
    inverted_index = {}
    edges = []
    for doc_index, (doc_id, shingle_counts) in enumerate(docs):
        for candidate in {
            candidate
            for shingle in shingle_counts
            for candidate in inverted_index.get(shingle, ())
        }:
            if (
                probability_jaccard(shingle_counts, docs[candidate][1])
                >= threshold - 1e-12
            ):
                edges.append((doc_id, docs[candidate][0]))
        for shingle in shingle_counts:
            inverted_index.setdefault(shingle, []).append(doc_index)
    return find_connected_components([doc_id for doc_id, _ in docs], edges)


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
