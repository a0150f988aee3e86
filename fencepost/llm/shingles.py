"""Word shingles of texts as 64-bit hashes, computed for many texts at once.

Words are runs of characters other than white space, with A to Z in lower case. A text's set holds its
distinct runs of `size` words; a text with fewer words is one shingle of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
#: Bytes hashed at once.
PIECE_BYTES = 1 << 17

BYTES = np.arange(256, dtype=np.uint8)
#: Which bytes are white space, and each byte with A to Z in lower case.
WHITE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + np.uint8(32), BYTES)

_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> HALF)) * MIXER
    values = (values ^ (values >> HALF)) * MIXER
    return values ^ (values >> HALF)


def _tables(length: int) -> list[np.ndarray]:
    """The first `length` powers of BASE and of its inverse modulo 2**64; kept for later calls."""
    if not _powers:
        for factor in (BASE, pow(BASE, -1, 1 << 64)):
            table = np.full(length, factor, np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def word_hashes(texts: Sequence[bytes], between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and how many words come before each text (and in all).

    `between` tells for each byte whether it separates words; the line feed must. The bytes are taken in pieces
    of PIECE_BYTES, so that a long text needs little more memory than its words' hashes; a word may span pieces.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    powers, inverses = _tables(PIECE_BYTES)
    starts, sums, inside = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], False
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at : at + PIECE_BYTES]
        apart = between[piece]
        edges = np.diff(np.concatenate(([True], apart, [True])).astype(np.int8))
        begin, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((LOWER[piece].astype(np.uint64) + np.uint64(1)) * powers[: len(piece)], out=total[1:])
        found = (total[end] - total[begin]) * inverses[begin]
        if inside and not apart[0]:  # the last word goes on
            done = at - int(starts[-1][-1])
            sums[-1][-1:] += found[:1] * np.uint64(pow(BASE, done, 1 << 64))
            begin, found = begin[1:], found[1:]
        inside = not apart[-1]
        if len(begin):
            starts.append(begin + at)
            sums.append(found)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return mix(np.concatenate(sums)), np.searchsorted(np.concatenate(starts), offsets)


def _join(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` neighbouring words."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(BASE) + words[i : i + n])
    return out


def shingle_runs(texts: Sequence[bytes], size: int = 5) -> list[np.ndarray]:
    """The shingles of each text in the order of its words, repeated ones included."""
    words, bounds = word_hashes(texts)
    runs = _join(words, size)
    cut = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = end - start
        cut.append(runs[start : end - size + 1] if n >= size else _join(words[start:end], n) if n else runs[:0])
    return cut


def shingle_sets(texts: Sequence[bytes], size: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    return [np.unique(run) for run in shingle_runs(texts, size)]
