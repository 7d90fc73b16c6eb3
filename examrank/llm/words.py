"""Words of many texts at once, as 64-bit hashes computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 17  # bytes of text handled at once, so that arrays stay in the cache; a longer text is handled alone
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.PCG64(11).random_raw(256).astype(np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, where each row starts and the last ends); NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, data[ends[row]:ends[to]], ends[row:to + 1] - ends[row]
        row = to


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the step and of its inverse, kept for the next call."""
    if len(_kept[0]) < n:
        for i, step in enumerate((int(_STEP), pow(int(_STEP), -1, 2**64))):
            row = np.full(n, step, np.uint64)
            row[0] = 1
            _kept[i] = np.multiply.accumulate(row)
    return _kept[0], _kept[1]


_kept = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word ``[^\\x20\\x09-\\x0D]+`` in order, and the number of words per row.

    A word's hash is a polynomial of its bytes.  One running sum over all bytes
    gives every word's share, which is then shifted back to the word's start."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts) - 1, np.int64)
    space = _SPACE[data]
    begin, end = ~space, ~space
    begin[1:] &= space[:-1]
    end[:-1] &= space[1:]
    inner = starts[(starts > 0) & (starts < len(data))]  # words end where a row does
    begin[inner] = ~space[inner]
    end[inner - 1] = ~space[inner - 1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    up, down = _powers(max(len(data), CHUNK))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    words = mix((total[end] - total[begin]) * down[begin])
    return words, np.diff(np.searchsorted(begin, starts))
