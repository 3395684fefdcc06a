"""Repeated passages against a search through all strings, on odd texts too."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from dropsight.llm.passages import without_repeated_passages
from dropsight.llm.suffixes import repeated_starts

SCHEMA = "doc_id long, text string, kept string"


def _texts(rng: random.Random) -> list[bytes]:
    block = bytes(rng.choice(b"abcde ") for _ in range(40))
    mixed = b"".join(block[i:i + rng.randint(1, 39)] + bytes([rng.choice(b"xyz")])
                     for i in (rng.randrange(40) for _ in range(15)))
    return [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 200))), mixed,
            b"a" * rng.randint(1, 300) + b"b", rng.choice([b"abcabd", b"ba"]) * rng.randint(1, 40)]


@pytest.mark.parametrize("room", [1 << 25, 8])
def test_suffix_sorting_finds_all_repeats(room):
    """With room for eight suffixes, queues go to disk and names are sorted by induction."""
    rng = random.Random(room)
    for _ in range(60):
        for text in _texts(rng):
            length = rng.choice([3, 5, 20])
            counts = Counter(text[i:i + length] for i in range(len(text) - length + 1))
            expected = [i + length <= len(text) and counts[text[i:i + length]] > 1
                        for i in range(len(text))]
            found = repeated_starts(np.frombuffer(text, np.uint8), length, room)
            assert found.tolist() == expected, (text, length)


def _expected(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int(np.count_nonzero(gone[1:] < gone[:-1]))
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        out.append((doc_id, len(text), int(gone.sum()), runs, kept))
    return sorted(out, key=str)


def test_documents_lose_repeated_passages(spark):
    rng = random.Random(12)

    def prose(n):
        return "".join(rng.choice("abcdefgh éß.") for _ in range(n))

    shared, twice = prose(90), prose(45)
    rows = [(i, prose(30) + shared[i:] + prose(30)) for i in range(12)]
    rows += [(20, twice + prose(5) + twice), (21, "z" * 500), (22, "ab" * 30), (23, None), (24, ""),
             (25, prose(39)), (26, prose(50_000) + shared), (27, rows[0][1]), (27, rows[0][1]),
             (None, shared), (28, prose(400))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = without_repeated_passages(docs, length=40, part=12).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=str) == _expected(rows, 40)


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
