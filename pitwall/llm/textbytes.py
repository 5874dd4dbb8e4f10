"""Vectorized word spans and hashes over the UTF-8 bytes of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on one slice of rows at a time,
so memory follows the slice, not the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; distinct inputs give distinct outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd step and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        made = []
        for step in (_STEP, pow(_STEP, -1, 1 << 64)):
            p = np.full(size, step, dtype=np.uint64)
            p[0] = 1
            made.append(np.cumprod(p))
        if n > 8 * SLICE_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def release_memory() -> None:
    """Give freed memory back to the system. Workers are reused, so they would keep what earlier tasks once needed."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) for runs of rows of about `limit` bytes.

    A null text has no bytes. A text longer than the limit forms a slice of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, dtype=width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def spans(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a row."""
    n = len(member)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inner = offsets[(offsets > 0) & (offsets < n)]
    fresh = np.empty(n, dtype=bool)
    fresh[0] = True
    np.logical_not(member[:-1], out=fresh[1:])
    fresh[inner] = True
    last = np.empty(n, dtype=bool)
    last[-1] = True
    np.logical_not(member[1:], out=last[:-1])
    last[inner - 1] = True
    return np.flatnonzero(fresh & member), np.flatnonzero(last & member) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, whatever its place, from one running sum."""
    up, down = _power_table(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def row_bounds(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row and the end, the index of its first span."""
    return np.searchsorted(starts, offsets, side="left")


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of `width` bytes, by the window's first byte."""
    if len(data) < width:
        return np.zeros(0, dtype=np.uint64)
    up, down = _power_table(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return (total[width:] - total[:-width]) * down[: len(data) - width + 1]


def text_word_hashes(
    texts: pa.Array, fold: np.ndarray | None = None, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, word hashes, bounds), where bounds has each row's first word and the end.

    `fold` maps bytes before they are hashed. A text longer than the limit is read in
    pieces that end between words, so only its hashes are held at once.
    """
    for first, end, data, offsets in text_slices(texts, limit):
        if len(data) <= limit:
            starts, ends = spans(~IS_SPACE[data], offsets)
            yield first, end, span_hashes(data if fold is None else fold[data], starts, ends), row_bounds(starts, offsets)
            continue
        found, at = [], 0
        while at < len(data):
            to = at + limit
            while to < len(data) and not IS_SPACE[data[to]]:
                to += 1
            piece = data[at:to]
            starts, ends = spans(~IS_SPACE[piece], np.array([0, len(piece)]))
            found.append(span_hashes(piece if fold is None else fold[piece], starts, ends))
            at = to
        words = np.concatenate(found)
        yield first, end, words, np.array([0, len(words)])
