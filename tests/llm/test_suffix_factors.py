"""Longest previous factors against a comparison with every earlier suffix."""

from __future__ import annotations

import os

import numpy as np
import pytest

from strata.llm.suffix_dedup import longest_previous_factors, previous_smaller


@pytest.mark.parametrize("values", [[], [3], [2, 2, 2, 2], [1, 2, 3, 4], [4, 3, 2, 1], [5, 1, 4, 4, 2, 6, 2, 0, 7], [*range(3, 40), *range(2, 40), 1]])
def test_previous_smaller_is_the_nearest(values):
    expected = [max((j for j in range(i) if values[j] < v), default=-1) for i, v in enumerate(values)]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_factors_equal_those_of_all_pairs(seed):
    random = np.random.default_rng(seed)
    # A byte of zero stands at the end of some strings, where numpy would drop it.
    suffixes = np.sort(random.integers(0, 2, (300, 8)).astype(np.uint8).view("S8").reshape(-1))
    position = random.integers(0, 40, len(suffixes))
    raw = [bytes(row) for row in suffixes.view(np.uint8).reshape(-1, 8)]
    expected = [
        max((len(os.path.commonprefix([a, b])) for b, q in zip(raw, position) if q < p), default=0) for a, p in zip(raw, position)
    ]
    assert longest_previous_factors(suffixes, position).tolist() == expected
