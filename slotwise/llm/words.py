"""Words of many texts at once, as positions and hashes in numpy arrays."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that each depends on all."""
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ h >> np.uint64(33)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))]) for b in (_BASE, inverse))


class Texts:
    """Texts laid end to end: `data` (UTF-8 bytes), `ends` (where each begins, and the end of the last).

    `space` marks ASCII white space; words are the runs between. `first` and `last` hold each word's
    first byte and the byte after it, `word_ends` where each text's words begin among them.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        self.ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        begin, end = int(self.ends[0]), int(self.ends[-1])
        self.data = np.frombuffer(data, np.uint8)[begin:end] if end > begin else np.empty(0, np.uint8)
        self.ends = self.ends - begin
        self.space = (self.data == 32) | (self.data - np.uint8(9) < 5)
        solid = ~self.space
        cut = np.zeros(len(self.data) + 1, bool)  # a text's end also ends its last word
        cut[self.ends] = True
        before = np.concatenate([[False], solid]) & ~cut
        self.first = np.flatnonzero(solid & ~before[:-1])
        self.last = np.flatnonzero(solid & ~(np.concatenate([solid, [False]]) & ~cut)[1:]) + 1
        self.word_ends = np.searchsorted(self.first, self.ends)
        self._sums = None

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[self.ends])

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges [first, last), equal for equal bytes wherever they stand."""
        size = 1 << max(20, len(self.data).bit_length())
        power, inverse = _powers(size)
        if self._sums is None:
            terms = _BYTE_CODES[self.data] * power[:len(self.data)]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mixed((self._sums[last] - self._sums[first]) * inverse[first] + (last - first).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.first, self.last)

    def owners(self, ends: np.ndarray) -> np.ndarray:
        """The text each item belongs to, where text i owns items ends[i] to ends[i + 1]."""
        return np.repeat(np.arange(len(ends) - 1), np.diff(ends))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive words (windows may cross from one text into the next)."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i:i + count]
    return mixed(out)
