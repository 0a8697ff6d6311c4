"""Words and word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np

PIECE_BYTES = 1 << 20
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACES = b"\t\n\v\f\r "
_SPACE = re.compile(rb"[\t-\r ]")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case A-Z and split at ASCII white space."""
    return text.lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values whose output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes all words of a text at once: the sum of each byte's code times a power of its place."""

    def __init__(self) -> None:
        codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        self.codes, self.powers = codes, np.ones(1, np.uint64)
        self.is_space = np.isin(np.arange(256), list(_SPACES))

    def __call__(self, text: bytes | None) -> np.ndarray:
        """One value for each word of :func:`words_of`; long texts go piece by piece."""
        found, start, text = [], 0, text or b""
        while start < len(text):
            cut = _SPACE.search(text, start + PIECE_BYTES)
            stop = cut.start() if cut else len(text)
            found.append(self._piece(text[start:stop]))
            start = stop
        return np.concatenate(found) if len(found) > 1 else found[0] if found else np.empty(0, np.uint64)

    def _piece(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        inside = np.flatnonzero(~self.is_space[data])
        if not len(inside):
            return np.empty(0, np.uint64)
        first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
        lengths = np.diff(first, append=len(inside))
        if lengths.max() > len(self.powers):
            self.powers = np.cumprod(np.full(2 * int(lengths.max()), _STEP))
        place = np.arange(len(inside)) - np.repeat(first, lengths)
        return mix(np.add.reduceat(self.codes[data[inside]] * self.powers[place], first))


def shingle_hashes(hashed: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; a shorter text is one shingle."""
    size = min(size, len(hashed))
    if not size:
        return hashed
    n = len(hashed) - size + 1
    total = hashed[:n]
    for i in range(1, size):
        total = mix(total + _STEP) + hashed[i:i + n]
    return mix(total + np.uint64(size))
