r"""Vectorized pre-tokenization of a block of texts for byte-level BPE.

The resulting words are the matches of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from tokenizers import Regex
from tokenizers.normalizers import Replace

from riskloom.llm.arrays import parent_indices_at, concat_ranges
from riskloom.llm.texts import TextBlock

OTHER, LETTER, NUMBER, WHITE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", WHITE: r"\s"}
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def find_word_boundaries(
    block: TextBlock, special_tokens: Sequence[bytes] = ()
) -> np.ndarray:
    """Return the starting byte offset of each word in valid UTF-8 texts, followed by the block's end offset.

    Each occurrence of a special token is one word, and the text on either side is split independently.
    """
    special_spans = _find_word_spans(block, special_tokens)
    segment_offsets = np.union1d(block.offsets, special_spans)
    classes = _classify_bytes(block.data)
    is_boundary = np.ones(len(block.data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[segment_offsets] = False

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    after_whitespace = np.flatnonzero(is_boundary[1:] & (classes == WHITE)) + 1
    last_whitespace = after_whitespace - 1
    is_boundary[after_whitespace] = block.data[last_whitespace] != ord(" ")
    for _ in range(2):
        last_whitespace -= block.data[last_whitespace] & 0xC0 == 0x80
    is_boundary[last_whitespace] = is_boundary[segment_offsets] = True

    starts, ends = _matches_to_spans(CONTRACTION.finditer(block.data.tobytes()))
    is_valid = is_boundary[starts] & (
        ends <= segment_offsets[parent_indices_at(segment_offsets, starts) + 1]
    )
    is_boundary[starts[is_valid] + 1], is_boundary[ends[is_valid]] = False, True

    is_boundary[
        concat_ranges(special_spans[0] + 1, special_spans[1] - special_spans[0] - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_word_spans(block: TextBlock, words: Sequence[bytes]) -> np.ndarray:
    data = block.data.tobytes()
    present_words = sorted(
        (word for word in words if word in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_words)))
    text_spans = (
        zip(block.offsets[:-1], block.offsets[1:], strict=True) if present_words else ()
    )
    return _matches_to_spans(
        match
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    )


def _matches_to_spans(matches) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_table = _classify_characters(np.arange(128)).tobytes() + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_indices, unique_code_points = pd.factorize(
        _code_points(data[non_ascii].tobytes().decode())
    )
    classes[non_ascii] = _classify_characters(unique_code_points)[char_indices][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the regex engine used to build vocabularies, as Unicode versions vary by engine."""
    characters = "".join(map(chr, code_points))
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        matching_chars = Replace(Regex(f"[^{pattern}]"), "").normalize_str(characters)
        classes[np.isin(code_points, _code_points(matching_chars))] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
