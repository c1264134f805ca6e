"""Hashes of words and five-word shingles, computed with numpy over whole Arrow text columns.

A word is a run of bytes that are neither white space nor ASCII punctuation, in
lower case. The hash of a word depends only on its bytes, so equal words have
equal hashes in every task and every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 16

_IN_WORD = np.ones(256, bool)
_IN_WORD[:128] = [chr(i).isalnum() for i in range(128)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit constants."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(seed)) | np.uint64(1)


_PLACE = constants(SHINGLE_WORDS, 11)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of text columns; keeps its tables of powers between batches."""

    def __init__(self) -> None:
        self._up = self._down = np.empty(0, np.uint64)

    def _tables(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            self._up, self._down = powers(_BASE, n), powers(_BASE_INVERSE, n)
        return self._up[:n], self._down[:n]

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all rows in one array, and where each row begins in it (n + 1 offsets).

        Null and empty texts have no words.
        """
        lowered = pc.utf8_lower(pc.fill_null(text.cast(pa.large_string()), ""))
        n = len(lowered)
        ends = np.frombuffer(lowered.buffers()[1], np.int64, n + 1, lowered.offset * 8)
        data = lowered.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and ends[-1] else np.empty(0, np.uint8)
        at, stop, hashes, begins = int(ends[0]), int(ends[-1]), [], []
        while at < stop:
            to = self._cut(data, ends, at, stop)
            found, where = self._piece(data[at:to], ends, at, to)
            hashes.append(found)
            begins.append(where + at)
            at = to
        if not hashes:
            return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), ends)

    @staticmethod
    def _cut(data: np.ndarray, ends: np.ndarray, at: int, stop: int) -> int:
        """The end of the next piece: the first place after PIECE_BYTES that is within no word."""
        to = at + PIECE_BYTES
        row_end = int(ends[np.searchsorted(ends, min(to, stop))])
        while to < row_end:
            gap = np.flatnonzero(~_IN_WORD[data[to:min(to + 4096, row_end)]])
            if len(gap):
                return to + int(gap[0])
            to += 4096
        return row_end

    def _piece(self, data: np.ndarray, ends: np.ndarray, at: int, to: int) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IN_WORD[data]
        begin, end = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        rows = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, to)] - at
        begin[rows] = inside[1:-1][rows]
        end[rows - 1] = inside[1:-1][rows - 1]
        first, last = np.flatnonzero(begin), np.flatnonzero(end) + 1
        up, down = self._tables(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * up, out=total[1:])
        return mix((total[last] - total[first]) * down[first]), first


def shingles(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of each row, in text order, and their offsets.

    A row of one to four words has one shingle of all its words; a row without words has none.
    """
    count = np.diff(offsets)
    sizes = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    total = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        total[:len(words) - k] += words[k:] * _PLACE[k]
    for row in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        own = words[offsets[row]:offsets[row + 1]]
        total[offsets[row]] = (own * _PLACE[:len(own)]).sum(dtype=np.uint64)
    keep = np.ones(len(words), bool)
    for k in range(1, SHINGLE_WORDS):
        keep[offsets[1:][count > k] - k] = False
    return mix(total[keep]), out
