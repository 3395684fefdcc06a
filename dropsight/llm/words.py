"""Words of many texts hashed at once, straight from Arrow buffers.

Words are runs of bytes other than the space and 0x09-0x0D, with A-Z read as
lower case.  Working on whole batches of bytes keeps Python out of the loop
over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


_POWERS = [np.ones(1, dtype=np.uint64)] * 2


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``size`` + 1 of each."""
    if len(_POWERS[0]) <= size:
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(max(size, BLOCK_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


@dataclass
class Words:
    """Hashed words of the rows ``first`` to ``last`` (exclusive) of a batch.

    ``row`` and ``line`` give each word's row (from 0) and its line within
    all lines of the block, ``sizes`` its bytes; ``line_starts`` has the first
    line of each row.
    """

    first: int
    last: int
    hashes: np.ndarray
    row: np.ndarray
    line: np.ndarray
    line_starts: np.ndarray
    sizes: np.ndarray


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """Hash the words of a string column, some rows at a time (nulls count as empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    content = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _hash_block(content[offsets[first]:offsets[last]],
                          offsets[first:last + 1] - offsets[first], first, last)
        first = last


def _hash_block(content: np.ndarray, offsets: np.ndarray, first: int, last: int) -> Words:
    size = len(content)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[content]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
    starts[borders] |= inside[1:-1][borders]
    ends[borders - 1] |= inside[1:-1][borders - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    # Hash of a word: sum of byte value times base to the power of its place,
    # taken from running sums and moved back to the word's first place.
    up, down = _powers(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_VALUES[content] * up[:size], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * down[begin]
                   + (end - begin).astype(np.uint64) * _GOLDEN)
    breaks = np.zeros(size + 1, dtype=np.int64)
    np.cumsum(content == 0x0A, out=breaks[1:])
    row = np.searchsorted(offsets, begin, side="right") - 1
    # Each row starts a line of its own.
    line = breaks[begin] + row
    return Words(first, last, hashes, row, line, breaks[offsets[:-1]] + np.arange(last - first),
                 end - begin)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words and their rows; a shorter text gives one run."""
    h, row = words.hashes, words.row
    count = len(h) - size + 1
    whole = np.flatnonzero(row[:count] == row[size - 1:]) if count > 0 else np.zeros(0, np.int64)
    out = np.zeros(len(whole), dtype=np.uint64)
    for k in range(size):
        out = mixed(out + _GOLDEN) + h[whole + k]
    per_row = np.bincount(row, minlength=words.last - words.first)
    begins = np.cumsum(per_row) - per_row
    short = np.flatnonzero((per_row > 0) & (per_row < size))
    few = np.zeros(len(short), dtype=np.uint64)
    for k in range(size):
        has = per_row[short] > k
        few[has] = mixed(few[has] + _GOLDEN) + h[begins[short[has]] + k]
    hashes = mixed(np.concatenate((out, few + per_row[short].astype(np.uint64))))
    rows = np.concatenate((row[whole], short))
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]
