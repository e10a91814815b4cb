"""Words, word hashes and shingle hashes of whole texts, vectorised over Arrow batches.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), with A-Z
lower-cased. One batch is one contiguous byte buffer, so every step here is a handful of numpy
passes over it; nothing loops over words in Python. Hashes are 64 bits wide and equal on every
machine, so they can be shuffled, joined and stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # an odd multiplier, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT_VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_LOWER_VALUE = _EXACT_VALUE[LOWER]


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest buffer seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            steps = np.full(size, _BASE, dtype=np.uint64), np.full(size, _INVERSE, dtype=np.uint64)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])
        return cls.up, cls.down


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column, and where each text starts and the last ends.
    A null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and len(column) else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """The words of a batch in order: hash and first byte of each, and per text the index of its
    first word (one entry more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray


def _sums(data: np.ndarray, lower: bool, without: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of any span as (sums[end] - sums[start]) * down[start]."""
    up, down = Powers.upto(len(data) + 1)
    values = (_LOWER_VALUE if lower else _EXACT_VALUE)[data]
    if without is not None:
        values[without] = 0
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(data)], out=sums[1:])
    return sums, down


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of every text of a buffer, with or without regard to A-Z."""
    filled = ~WHITE_SPACE[data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = filled[edges]
    starts = np.flatnonzero(begins)
    # White space has the value 0 here, so a word's span may reach to the next word.
    sums, down = _sums(data, lower, ~filled)
    ends = np.append(starts[1:], len(data))
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, np.searchsorted(starts, offsets))


class Lines(NamedTuple):
    """The lines of a batch in order: where each starts and ends, hash and number of code points of
    its key (the line without ASCII white space at its ends), and per text the index of its first
    line. A text has one line more than line feeds, so an empty one has one."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray


def lines_of(data: np.ndarray, offsets: np.ndarray, lower: bool = True, stripped: bool = True) -> Lines:
    """Split every text of a buffer at line feeds and hash the lines' keys, with or without regard
    to A-Z; with ``stripped`` off, keys are the whole lines."""
    feeds = np.flatnonzero(data == 10)
    texts = len(offsets) - 1
    before = np.searchsorted(feeds, offsets)
    firsts = before + np.arange(texts + 1)
    owner = np.repeat(np.arange(texts), np.diff(before))
    starts, ends = np.empty(firsts[-1], dtype=np.int64), np.empty(firsts[-1], dtype=np.int64)
    starts[firsts[:-1]], ends[firsts[1:] - 1] = offsets[:-1], offsets[1:]
    at = np.arange(len(feeds)) + owner
    ends[at], starts[at + 1] = feeds, feeds + 1
    a, b = starts, ends
    filled = np.flatnonzero(~WHITE_SPACE[data])
    first, after = np.searchsorted(filled, starts), np.searchsorted(filled, ends)
    if stripped:
        some = after > first
        a, b = starts.copy(), starts.copy()
        a[some], b[some] = filled[first[some]], filled[after[some] - 1] + 1
    sums, down = _sums(data, lower)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    lengths = np.where(after > first, points[b] - points[a], 0)
    return Lines(starts, ends, mix((sums[b] - sums[a]) * down[a]), lengths, firsts)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and per text the index of its first
    run. A text of fewer words has its whole sequence as its one run; one without words has none."""
    counts = np.diff(words.firsts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    firsts = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(firsts[-1]) + np.repeat(words.firsts[:-1] - firsts[:-1], runs)
    left = np.repeat(counts, runs) if (counts < width).any() else None
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(width, dtype=np.uint64)))
    for k in range(width):
        part = padded[at + k]
        if left is not None:
            part[left <= k] = 0
        out = out * np.uint64(_BASE) + part
    return mix(out), firsts


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = 2 << 20, rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece has at most ``rows`` rows and ``limit`` bytes of
    ``column``, or one row. It bounds the working arrays, which take several times the text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


def trigram_counts(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Per text of a buffer, how often each of ``size`` hashed runs of three bytes occurs."""
    texts = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((texts, size), dtype=np.float32)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(12)
    inside = np.ones(len(grams), dtype=bool)  # a run that reaches into the next text is none
    for k in (1, 2):
        at = offsets[1:-1] - k
        inside[at[(at >= 0) & (at < len(grams))]] = False
    rows = np.repeat(np.arange(texts), np.diff(offsets))[: len(grams)]
    cells = rows * size + (grams % np.uint32(size)).astype(np.int64)
    return np.bincount(cells[inside], minlength=texts * size).reshape(texts, size).astype(np.float32)


def longs(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed integers that Spark stores."""
    return hashes.view(np.int64)
