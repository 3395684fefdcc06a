"""Draw documents that look like a target text collection.

Words are hashed into a fixed number of buckets.  A bucket's gain says how much
more common it is in the target than in the documents; a document's weight is
the mean gain of its words.  Random noise of the Gumbel kind is added to the
weights, so taking the highest scores draws documents in proportion to their
importance, without putting any back.

The draw never sorts all documents.  A distributed quickselect picks random
rows as pivots, counts exactly how many rows lie above and at each, and keeps
only the range that holds the last drawn row.  The winners alone are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsight.llm.tables import stored

BUCKETS = 10_000
BLOCK_BYTES = 1 << 20
PIVOTS = 15
NO_ID = 2 ** 63 - 1

# Digits, lower-case letters and all bytes of non-ASCII characters are kept.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                 else 32 for b in range(256))


def feature_buckets(text: bytes, size: int = 1, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``size`` words of a text in UTF-8, some at a time.

    A very long text is read in blocks, which end between words.
    """
    begin, carried = 0, []
    while begin < len(text):
        end = begin + BLOCK_BYTES
        block = text[begin:end].translate(_LETTERS)
        while end < len(text) and block[-1] != 32:
            more = text[end:end + 4096].translate(_LETTERS)
            cut = more.find(32) + 1 or len(more)
            block, end = block + more[:cut], end + cut
        begin = end
        words = block.split()
        runs = words
        if size > 1:
            joined = carried + words
            runs = words + [b" ".join(joined[k - n:k]) for n in range(2, size + 1)
                            for k in range(max(n, len(carried) + 1), len(joined) + 1)]
            carried = joined[1 - size:]
        yield np.fromiter(map(crc32, runs), dtype=np.int64, count=len(runs)) % buckets


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column)


def bucket_counts(docs: DataFrame, size: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for found in feature_buckets(text, size, buckets):
                    np.add.at(total, found, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed target and document frequencies."""
    buckets = len(docs)
    docs_total, target_total = float(docs.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * docs_total / ((s + 1.0) * target_total)))
                     for s, t in zip(docs.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _above(key: dict) -> Column:
    """Rows that come before ``key``: a higher score, or the same and a smaller id."""
    return (F.col("score") > key["score"]) | ((F.col("score") == key["score"])
                                              & (F.col("order_id") < key["order_id"]))


def _at(key: dict) -> Column:
    return (F.col("score") == key["score"]) & (F.col("order_id") == key["order_id"])


def select_kth(keys: DataFrame, k: int) -> dict:
    """The ``k``-th row (from 1) of ``keys`` by score downwards, then order_id.

    ``keys`` is a stored table with at least ``k`` rows.  Each round counts the
    rows above and at a few random pivots and goes on between two of them.
    """
    within, before = F.lit(True), 0
    turn = 0
    while True:
        rows = keys.where(within)
        pivots = [row.asDict() for row in
                  rows.orderBy(F.xxhash64("order_id", F.lit(turn))).select("score", "order_id")
                  .limit(PIVOTS).distinct().collect()]
        pivots.sort(key=lambda p: (-p["score"], p["order_id"]))
        counts = rows.agg(*[F.count_if(test(p)).alias(f"{name}{i}") for i, p in enumerate(pivots)
                            for name, test in (("above", _above), ("at", _at))]).collect()[0]
        low = None
        for i, pivot in enumerate(pivots):
            above = before + counts[f"above{i}"]
            if above < k <= above + counts[f"at{i}"]:
                return pivot
            if above >= k:
                within = within & _above(pivot)
                break
            low = i
        if low is not None:
            within = within & ~_above(pivots[low]) & ~_at(pivots[low])
            before += counts[f"above{low}"] + counts[f"at{low}"]
        turn += 1


def ranked(rows: DataFrame) -> DataFrame:
    """Number rows 1, 2, 3... by score downwards, then order_id, without one big task.

    Rows are sorted over all tasks; each task's numbers start after those of
    the tasks before it.
    """
    spread = stored(rows.repartitionByRange(F.desc("score"), F.asc("order_id"))
                    .sortWithinPartitions(F.desc("score"), F.asc("order_id"))
                    .withColumn("place", F.monotonically_increasing_id()), "winners")
    part = F.shiftright("place", 33)
    sizes = spread.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return spread.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "rank", F.col("start") + F.col("place") - F.shiftleft("part", 33) + 1) \
        .drop("part", "start", "place")


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, size: int = 1,
                        buckets: int = BUCKETS, least_words: int = 20, seed: int = 2024,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` per cent of the documents, those most like ``target`` likelier.

    Returns one row per document: the id, ``n_features``, ``weight``, ``score``
    and ``rank`` (null when not drawn), all long.  Documents of fewer than
    ``least_words`` words are weighed but never drawn, and don't count towards
    the percentage.  Null and empty texts have no features and weight 0.  Equal
    scores go to the smaller id; rows with a null id come last.  Repeated rows
    are drawn one by one.  An empty target weighs all words by their rarity, an
    empty document table gives an empty result.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, size, buckets, text_col),
                         bucket_counts(target, size, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights, words = [], [], []
            for text in _texts(batch.column(1)):
                n = total = 0
                for found in feature_buckets(text, size, buckets):
                    n += len(found)
                    total += int(gains[found].sum())
                features.append(n)
                weights.append(total // n if n else 0)
                # Of n words, a text has n + (n - 1) + ... runs of up to ``size`` words.
                words.append(n if size == 1 else sum(
                    map(len, feature_buckets(text, 1, buckets))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, pa.int64()) for v in (features, weights, words))],
                ["id", "n_features", "weight", "words"])

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(weigh, "id long, n_features long, weight long, words long")
        .select("*", (F.col("weight") + gumbel).cast("long").alias("score"),
                F.coalesce("id", F.lit(NO_ID)).alias("order_id")), "scored")
    eligible = scored.where(F.col("words") >= least_words)
    draws = eligible.count() * percent // 100
    out = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not draws:
        return scored.select(*out, undrawn)
    last = select_kth(eligible, draws)
    won = (F.col("words") >= least_words) & (_above(last) | _at(last))
    # Copies of the last row share its key, so the ranks decide among them.
    winners = ranked(scored.where(won)).select(
        *out, F.when(F.col("rank") <= draws, F.col("rank")).alias("rank"))
    return reduce(DataFrame.unionByName, [scored.where(~won).select(*out, undrawn), winners])
