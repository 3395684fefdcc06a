"""Counts of neighbouring byte pairs: a fixed-size profile of any text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dropsight.llm.words import BLOCK_BYTES

PAIRS = 1024
_HALF = np.random.default_rng(7).integers(0, 1 << 20, size=(2, 256))


def pair_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each run of rows, a matrix of hashed byte-pair counts (nulls count as empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts), first + 1000)
        part = content[offsets[first]:offsets[last]]
        row = np.repeat(np.arange(last - first), np.diff(offsets[first:last + 1]))
        inside = row[1:] == row[:-1]
        codes = ((_HALF[0][part[:-1]] + _HALF[1][part[1:]]) % PAIRS + row[:-1] * PAIRS)[inside]
        yield np.bincount(codes, minlength=(last - first) * PAIRS).reshape(-1, PAIRS)
        first = last
