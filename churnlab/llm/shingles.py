"""Vectorised 64-bit hashes of the words of a text and of their runs."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.Generator(np.random.PCG64(20240101))
BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
PLACE = _random.integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)
RUN = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
BLOCK = 1 << 21


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block(data: np.ndarray) -> np.ndarray:
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.empty(0, np.uint64)
    sizes = ends - begins
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    letters = BYTE[data[inside]] * PLACE[place & 4095]
    return mixed(np.add.reduceat(letters, first) + sizes.astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word (separated by ASCII white space); long texts go in blocks cut at a space."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    parts, at = [], 0
    while len(data) - at > BLOCK:
        spaces = np.flatnonzero(SPACE[data[at : at + BLOCK]])
        end = at + int(spaces[-1]) if len(spaces) and spaces[-1] else len(data)
        parts.append(_block(data[at:end]))
        at = end
    return np.concatenate([*parts, _block(data[at:])])


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; a shorter text is one run, a text without words has none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i : i + n] * RUN[i]
    return mixed(total + np.uint64(size))
