"""Words of a batch of texts as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  White space is ASCII, so cutting
UTF-8 bytes gives the same words as cutting characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)

#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 512
#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S32, _S29 = np.uint64(32), np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> _S32)) * _A
    x = (x ^ (x >> _S29)) * _B
    return x ^ (x >> _S32)


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive parts of a text column: first row, end row, their bytes, and each row's bounds in them.

    A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row (one more entry than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = True, space
    after = np.empty(len(data) + 1, bool)
    after[:-1], after[-1] = space, True
    before, after = before[:-1].copy(), after[1:].copy()
    full = bounds[:-1][np.diff(bounds) > 0]
    before[full] = True
    after[bounds[1:][np.diff(bounds) > 0] - 1] = True
    word = ~space
    starts, ends = np.flatnonzero(word & before), np.flatnonzero(word & after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash per word; ``fold`` maps bytes first (A-Z to a-z by default)."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = fold[data]
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = ends - starts
    out = size.astype(np.uint64) * _B
    rows, at = np.arange(len(starts)), starts
    left = np.where(size > LONG_WORD, 0, size)
    while len(rows):
        going = left > 0
        if not going.all():
            rows, at, left = rows[going], at[going], left[going]
            if not len(rows):
                break
        got = (out[rows] ^ (lanes[at] & _MASKS[np.minimum(left, 8)])) * _A
        out[rows] = got ^ (got >> _S32)
        at, left = at + 8, left - 8
    for i in np.flatnonzero(size > LONG_WORD):
        word = padded[starts[i]:ends[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return mix(out)


def windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a row, and the number of runs before each row.

    A row with fewer words, but at least one, gives one run: its whole sequence.
    """
    count = np.diff(first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    before = np.zeros(len(first), np.int64)
    np.cumsum(runs, out=before[1:])
    start = np.repeat(first[:-1] - before[:-1], runs) + np.arange(before[-1])
    padded = np.zeros(len(words) + width, np.uint64)
    padded[:len(words)] = words
    short = np.repeat(count < width, runs)
    length = np.repeat(np.minimum(count, width), runs)
    out = length.astype(np.uint64)
    for k in range(width):
        part = padded[start + k]
        if short.any():
            part = np.where(k < length, part, np.uint64(0))
        out = (out ^ part) * _A
        out ^= out >> _S29
    return mix(out), before
