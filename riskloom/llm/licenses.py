"""Detect license texts and notices in documents, reporting the coverage and span of each match.

The templates' word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted
index that is shipped with the tasks. Hits for one template on nearby diagonals form a candidate, which
is verified by a banded local alignment around those diagonals. The corpus is never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError
from riskloom.llm.arrays import (
    run_start_mask,
    to_list_array,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_offsets,
    rolling_hashes,
    winnow,
)
from riskloom.llm.license_templates import TEMPLATES
from riskloom.llm.texts import (
    NON_PUNCTUATION_TABLE,
    TextBlock,
    Words,
    with_block_columns,
)
from riskloom.storage.filesystem import require_path_exists

NGRAM_SIZE = 3
WINNOW_WIDTH = 4

# Long templates keep about one in WINNOW_WIDTH trigrams. Short ones keep roughly this many or more.
MIN_FINGERPRINTS = 4

# Minimum fraction of a template's fingerprints that must match to produce a candidate.
MIN_HIT_RATIO = 0.1

# Maximum drift of an alignment from its hits, as a fraction of the template's word count.
ALIGNMENT_BAND_RATIO = 0.2

MATCH, MISMATCH, GAP = 2, -1, -1

# Size limit, since templates are shipped with every task. The full SPDX license list is far smaller.
TEMPLATE_BYTES = 32 * 1024**2

MATCHES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
)


@dataclass(frozen=True)
class Template:
    """A license template as word hashes. ``required`` holds the word indices of each phrase in braces."""

    license: str
    words: np.ndarray
    required: list[np.ndarray]

    @classmethod
    def of(cls, name: str, text: str) -> "Template":
        segments = Words.of(
            TextBlock.of(pa.array(re.split("[{}]", text))).lower(),
            NON_PUNCTUATION_TABLE,
        )
        if len(segments.starts) < NGRAM_SIZE:
            raise ValueError(f"a template of {name} has fewer than {NGRAM_SIZE} words")
        return cls(
            name,
            segments.hashes(),
            list(map(np.arange, segments.offsets[1::2], segments.offsets[2::2])),
        )

    @property
    def band(self) -> int:
        return max(round(ALIGNMENT_BAND_RATIO * len(self.words)), NGRAM_SIZE - 1)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the winnowed trigram hashes and their word indices."""
        ngram_hashes = rolling_hashes(self.words, NGRAM_SIZE)
        selected = np.unique(
            winnow(
                ngram_hashes,
                int(np.clip(len(ngram_hashes) // MIN_FINGERPRINTS, 1, WINNOW_WIDTH)),
            )
        )
        return ngram_hashes[selected], selected

    def could_match(self, words: np.ndarray, min_coverage: float) -> bool:
        """Check that all required words are present and the multiset word overlap reaches ``min_coverage``."""
        codes, uniques = pd.factorize(np.concatenate((self.words, words)))
        template_codes = codes[: len(self.words)]
        template_counts, text_counts = (
            np.bincount(part, minlength=len(uniques))
            for part in (template_codes, codes[len(template_codes) :])
        )
        meets_coverage = (
            np.minimum(template_counts, text_counts).sum() / len(template_codes)
            >= min_coverage
        )
        return meets_coverage and all(
            text_counts[template_codes[phrase]].all() for phrase in self.required
        )

    def accepts(self, places: np.ndarray, min_coverage: float) -> bool:
        """Check that an alignment reaches ``min_coverage`` and matches every required phrase exactly."""
        has_required_phrases = all(
            (places[phrase] >= 0).all() and (np.diff(places[phrase]) == 1).all()
            for phrase in self.required
        )
        return has_required_phrases and (places >= 0).mean() >= min_coverage


@dataclass(frozen=True)
class TemplateIndex:
    """An inverted index from each fingerprint to its (template, word index) postings."""

    templates: list[Template]
    fingerprints: pd.Index
    offsets: np.ndarray
    posted_template: np.ndarray
    posted_word: np.ndarray

    @classmethod
    def of(cls, license_texts: Sequence[tuple[str, str]]) -> "TemplateIndex":
        templates = [Template.of(*entry) for entry in license_texts]
        hashes, positions = zip(
            *(template.fingerprints() for template in templates), strict=True
        )
        template_ids = np.repeat(
            np.arange(len(templates)),
            [len(template_hashes) for template_hashes in hashes],
        )
        hashes, positions = np.concatenate(hashes), np.concatenate(positions)
        order = np.argsort(hashes)
        is_run_start = run_start_mask(hashes[order])
        return cls(
            templates,
            pd.Index(hashes[order][is_run_start]),
            run_offsets(is_run_start),
            template_ids[order],
            positions[order],
        )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return candidates as (document index, template index, earliest start word, latest start word)."""
        entry = self.fingerprints.get_indexer(rolling_hashes(hashes, NGRAM_SIZE))
        hit_positions = np.flatnonzero(entry >= 0)
        counts = np.diff(self.offsets)[entry[hit_positions]]
        posting = concat_ranges(self.offsets[entry[hit_positions]], counts)
        hit_positions = np.repeat(hit_positions, counts)
        hits = np.stack(
            (
                parent_indices_at(offsets, hit_positions),
                self.posted_template[posting],
                hit_positions - self.posted_word[posting],
            )
        )
        document, template, diagonal = hits[:, np.lexsort(hits[::-1])]

        bands, lengths = np.array([(t.band, len(t.words)) for t in self.templates]).T
        is_chain_start = (
            run_start_mask(document)
            | run_start_mask(template)
            | (np.diff(diagonal, prepend=0) > bands[template])
        )
        # Split hit chains that are wider than their template to bound the alignment size.
        drift = (
            diagonal
            - diagonal[is_chain_start][parent_indices(run_offsets(is_chain_start))]
        )
        cluster_offsets = run_offsets(
            is_chain_start | run_start_mask(drift // lengths[template])
        )
        first = cluster_offsets[:-1]
        last = cluster_offsets[1:] - 1
        has_min_hits = (
            np.diff(cluster_offsets)
            >= MIN_HIT_RATIO * np.bincount(self.posted_template)[template[first]]
        )
        first = first[has_min_hits]
        last = last[has_min_hits]
        return zip(
            document[first],
            template[first],
            diagonal[first],
            diagonal[last],
            strict=True,
        )


class _Match(NamedTuple):
    first: int
    last: int
    score: int
    coverage: float
    license: str


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column with every ``(license, coverage, start, end)`` match in ``text``, in order.

    ``coverage`` is the fraction of template words matched, and spans are UTF-8 byte offsets. Matching
    ignores case, punctuation, comment markers and line breaks. Overlaps are resolved by highest
    alignment score, then highest coverage, then earliest position and license name. Null and empty
    texts produce an empty list, and duplicate rows are preserved. The templates are a fixed list
    supplied by the caller, so the data sent to executors does not grow with the corpus.
    """
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError(
            "at least one template and a coverage between 0 and 1 are needed"
        )
    return with_block_columns(
        docs,
        partial(_scan_block, TemplateIndex.of(templates), min_coverage),
        MATCHES_SCHEMA,
        ["text"],
    )


def load_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Load full license texts as templates from files named after their license, such as ``MIT.txt``.

    Braces are treated as ordinary punctuation. The total file size is checked before reading.
    """
    require_path_exists(spark, folder)
    files = spark.read.load(folder, format="binaryFile")
    if (files.agg(F.sum("length")).first()[0] or 0) > TEMPLATE_BYTES:
        raise InvalidInputError(
            f"{folder} holds more than {TEMPLATE_BYTES} bytes, too much for license texts"
        )
    return sorted(
        (
            path.rpartition("/")[2].removesuffix(".txt"),
            re.sub("[{}]", " ", content.decode(errors="replace")),
        )
        for path, content in files.select("path", "content").collect()
    )


def align(template: np.ndarray, words: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the best local alignment score and each template word's index in ``words`` (-1 if unmatched).

    Template word ``i`` can align with words ``i`` to ``i + width - 1``, where the band width is
    ``len(words) - len(template) + 1``. Column ``j`` of the score matrix is the band's ``j``-th diagonal.
    A full license needs millions of cells, so only scores are stored, in the smallest dtype that fits.
    """
    width = len(words) - len(template) + 1
    scores = np.zeros(
        (len(template) + 1, width + 1), np.min_scalar_type(MATCH * len(template))
    )
    prev_row = np.zeros(width + 1, np.int32)
    gap_penalties = GAP * np.arange(width, dtype=np.int32)
    for row, word in enumerate(template):
        diagonal = prev_row[:-1] + MISMATCH
        diagonal[words[row : row + width] == word] += MATCH - MISMATCH
        best = np.maximum(np.maximum(diagonal, prev_row[1:] + GAP), 0)
        scores[row + 1, :-1] = prev_row[:-1] = (
            np.maximum.accumulate(best - gap_penalties) + gap_penalties
        )

    positions = np.full(len(template), -1)
    row, column = divmod(int(scores.argmax()), width + 1)
    while score := scores.item(row, column):
        is_match = template[row - 1] == words[row - 1 + column]
        if score == scores.item(row - 1, column) + (MATCH if is_match else MISMATCH):
            row -= 1
            positions[row] = row + column if is_match else -1
        elif score == scores.item(row - 1, column + 1) + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), positions


def _scan_block(index: TemplateIndex, min_coverage: float, block: TextBlock) -> list:
    words = Words.of(block.lower(), NON_PUNCTUATION_TABLE)
    hashes, matches = words.hashes(), []
    for document, template_id, min_start, max_start in index.candidates(
        hashes, words.offsets
    ):
        template = index.templates[template_id]
        region = np.arange(
            min_start - template.band, max_start + template.band + len(template.words)
        )
        in_document = (region >= words.offsets[document]) & (
            region < words.offsets[document + 1]
        )
        region_hashes = hashes.take(region, mode="clip") * in_document
        if template.could_match(region_hashes, min_coverage):
            score, positions = align(template.words, region_hashes)
            if template.accepts(positions, min_coverage):
                matched_indices = region[positions[positions >= 0]]
                matches.append(
                    _Match(
                        matched_indices[0],
                        matched_indices[-1],
                        score,
                        len(matched_indices) / len(positions),
                        template.license,
                    )
                )

    matches = _drop_overlapping_matches(matches, len(hashes))
    first, last = np.array([match[:2] for match in matches], np.int64).reshape(-1, 2).T
    columns = {
        "license": pa.array([match.license for match in matches], pa.string()),
        "coverage": pa.array([match.coverage for match in matches], pa.float64()),
        "start": words.starts[first]
        - block.offsets[parent_indices_at(words.offsets, first)],
        "end": words.ends[last]
        - block.offsets[parent_indices_at(words.offsets, first)],
    }
    return [
        to_list_array(
            np.searchsorted(first, words.offsets),
            pa.StructArray.from_arrays(columns.values(), list(columns)),
        )
    ]


def _drop_overlapping_matches(matches: list[_Match], num_words: int) -> list[_Match]:
    is_covered = np.zeros(num_words, bool)
    selected = []
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.first, match.license),
    ):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected)
