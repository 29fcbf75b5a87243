"""Hashes of words and of runs of values, for whole batches of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(256).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close ones end far apart."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@lru_cache(4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    up, down = (np.cumprod(np.full(size, p, np.uint64)) for p in (_STEP, pow(_STEP, -1, 1 << 64)))
    return up, down


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``, separated by ASCII white space.

    Returns a hash, start and end for each word, and the offset of each text among the words.
    """
    inside = ~_SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _powers(max(12, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[: len(data)])])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values, by its start."""
    size = max(0, len(values) - length + 1)
    result, done, power, width = None, 0, values, 1
    while done < length:
        if length & width:
            part = power[done : done + size]
            result = part if result is None else result * np.uint64(_STEP) + part
            done += width
        if done < length:
            power = power[:-width] * np.uint64(_STEP + 2 * width) + power[width:] if len(power) > width else power[:0]
            width *= 2
            if len(power) == 0 and size == 0:
                return np.zeros(0, np.uint64)
    return mixed(result)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values, by its start."""
    size = max(0, len(values) - width + 1)
    span = 1
    while 2 * span <= width and size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span : width - span + size]) if size else values[:0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length`` of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
