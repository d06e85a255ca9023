"""Hashes of word runs, computed for whole texts at once with numpy."""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)

#: Bytes hashed at a time; a longer word or run of words takes as much as it needs.
BLOCK_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, 1 << 14), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, by the run's first word.

    Equal runs have equal hashes in every text.  Fewer words than ``width`` give no hash.
    """
    count = len(words) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    text = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.append(np.flatnonzero(text == 32), len(text))
    starts = np.concatenate(([0], ends[:-1] + 1))
    first, last = starts[:count], ends[width - 1:]
    out, low = np.empty(count, np.uint64), 0
    while low < count:
        high = max(low + 1, int(np.searchsorted(last, first[low] + BLOCK_BYTES, "right")))
        begin, end = first[low], last[high - 1]
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum((text[begin:end].astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, end - begin), out=sums[1:])
        at = first[low:high] - begin
        out[low:high] = (sums[last[low:high] - begin] - sums[at]) * _powers_of(INVERSE, int(end - begin))[at]
        low = high
    return _mixed(out)
