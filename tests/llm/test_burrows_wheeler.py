"""Test the suffix array, wavelet tree LF mapping and capped LCP array against naive implementations."""

import os

import numpy as np
import pytest

from riskloom.llm.burrows_wheeler import WaveletTree, suffix_array
from riskloom.llm.suffix_dedup import build_lcp_array


@pytest.fixture(
    params=[(0, 2), (1, 2), (63, 2), (64, 3), (300, 3), (300, 300), (500, 2**20)],
    ids=str,
)
def symbols(request):
    length, alphabet_size = request.param
    return np.append(
        np.random.default_rng(length).integers(1, alphabet_size, length), 0
    )


def test_suffix_array_matches_naive_sort(symbols):
    assert suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:].tolist()
    )


def test_lf_mapping_returns_suffix_one_symbol_earlier(symbols):
    suffix_starts = suffix_array(symbols)
    previous_rows = WaveletTree(symbols[suffix_starts - 1]).previous(
        np.arange(len(symbols))
    )
    assert (suffix_starts[previous_rows] == (suffix_starts - 1) % len(symbols)).all()


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_lcp_array_is_exact_up_to_limit(symbols, limit):
    suffix_starts = suffix_array(symbols)
    suffixes = [symbols[start:].tolist() for start in suffix_starts]
    expected = [
        min(len(os.path.commonprefix(suffixes[row - 1 : row + 1])), limit)
        for row in range(1, len(suffixes))
    ]
    assert build_lcp_array(
        WaveletTree(symbols[suffix_starts - 1]), len(symbols), limit
    ).tolist() == [0, *expected]
