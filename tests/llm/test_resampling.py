"""Importance resampling against a plain computation, on odd rows too."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from dropsight.llm import resampling
from dropsight.llm.resampling import feature_buckets, importance_resample

SCHEMA = "doc_id long, text string, score string"
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _features(text, size=1):
    words = WORDS.findall((text or "").encode().translate(LOWER))
    return [crc32(b" ".join(words[i:i + n])) % 10_000 for n in range(1, size + 1)
            for i in range(len(words) - n + 1)]


def _expected(docs, target):
    held = {i: _features(text) for i, text in docs}
    s, t = (Counter(f for fs in group for f in fs)
            for group in (held.values(), [_features(x) for x in target]))
    totals = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for i, found in held.items():
        gains = [math.floor(1000 * math.log((t[f] + 1.0) * totals[0] / ((s[f] + 1.0) * totals[1])))
                 for f in found]
        noise = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((i, len(found), weight, weight + math.floor(
            -1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(order[:len(order) * 10 // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_equals_a_plain_computation(spark):
    rng = random.Random(3)
    words = ["Über", "cat", "Dog", "x9", "den", "é", "run"]
    docs = [(i, " ,".join(rng.choices(words, weights=range(1, 8), k=rng.randint(0, 60))))
            for i in range(300)] + [(300, None), (301, ""), (302, "cat; " * 300_000)]
    target = ["dog dog cat", None, "über"]
    found = importance_resample(
        spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA),
        spark.createDataFrame([(t,) for t in target], "text string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(docs)
    assert set(rows) == _expected(docs, target)


def test_runs_of_words_span_blocks(monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 16)
    text = "One two, three four five six seven eight nine ten eleven"
    found = [b for part in feature_buckets(text.encode(), 3) for b in part.tolist()]
    assert sorted(found) == sorted(_features(text, 3))


def test_copies_and_null_ids_are_drawn_one_by_one(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(5, text, "")] * 15 + [(None, text, "")] * 15, SCHEMA)
    rows = importance_resample(docs, docs.select("text")).collect()
    assert len(rows) == 30
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    empty = importance_resample(docs.limit(0), docs.select("text"))
    assert empty.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert empty.collect() == []
