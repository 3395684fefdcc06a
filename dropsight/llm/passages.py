"""Remove passages that occur more than once anywhere in the documents.

Every string of ``length`` bytes that starts in two places is found, in one
document or in two, and all bytes it covers are removed.

Equal strings must meet in one task.  Each string is led by its smallest hashed
part of ``PART`` bytes, so equal strings have the same leader.  Neighbouring
strings mostly share theirs and travel together as one stretch of text.  A
leader that occurs once needs no further work, and of equal stretches one stands
for all.  The rest is sorted by suffixes, a task at a time, see ``suffixes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dropsight.llm.suffixes import repeated_starts
from dropsight.llm.tables import stored
from dropsight.llm.words import mixed

LENGTH = 400
PART = 100
BLOCK = 1 << 21
TASK_BYTES = 1 << 23
# No text in UTF-8 has this byte.
BORDER = 0xFF

_BASE = 0x9E3779B97F4A7C15
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Leaders:
    """Cuts a text into stretches of strings with the same leader."""

    def __init__(self, length: int, part: int) -> None:
        self.length, self.part = length, part
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def stretches(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """For each block of a text: first string, strings, leader and spots of each stretch.

        ``spots`` counts the places of the leader, which is above one where a
        stretch may repeat itself.
        """
        for begin in range(0, len(text) - self.length + 1, BLOCK):
            block = np.frombuffer(text, np.uint8, min(BLOCK + self.length - 1, len(text) - begin), begin)
            yield self._cut(block, begin)

    def _cut(self, block: np.ndarray, begin: int) -> tuple[np.ndarray, ...]:
        size, part, width = len(block), self.part, self.length - self.part + 1
        if len(self._up) <= size:
            self._up = _powers(_BASE, 2 * size + 1)
            self._down = _powers(pow(_BASE, -1, 1 << 64), 2 * size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_VALUES[block] * self._up[:size], out=sums[1:])
        parts = mixed((sums[part:] - sums[:-part]) * self._down[:size - part + 1])
        least = _sliding_least(parts, width)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        strings = np.diff(first, append=len(least))
        spots = np.array([np.count_nonzero(parts[f:f + n + width - 1] == least[f])
                          for f, n in zip(first.tolist(), strings.tolist(), strict=True)])
        return first + begin, strings, least[first].view(np.int64), spots


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima within blocks of that size."""
    count = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, 2 ** 64 - 1, np.uint64)).reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], onward[width - 1:width - 1 + count])


def _stretches(texts: DataFrame, length: int, part: int) -> DataFrame:
    """(id, mark, first, strings, leader, digest, spots) of every stretch of every text."""
    names = ["id", "mark", "first", "strings", "leader", "digest", "spots"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(length, part)
        for batch in batches:
            for doc, mark, value in zip(*(batch.column(i) for i in range(3)), strict=True):
                text = value.as_py() or b""
                for first, strings, leader, spots in leaders.stretches(text):
                    view = memoryview(text)
                    digests = np.array([xxh3_64_intdigest(view[f:f + n + length - 1]) for f, n in
                                        zip(first.tolist(), strings.tolist(), strict=True)], np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc.as_py()] * len(first), pa.int64()),
                         pa.array([mark.as_py()] * len(first), pa.int64()), pa.array(first, pa.int64()),
                         pa.array(strings, pa.int32()), pa.array(leader),
                         pa.array(digests.view(np.int64)), pa.array(spots, pa.int32())], names)

    return texts.mapInArrow(cut, "id long, mark long, first long, strings int, leader long, "
                                 "digest long, spots int")


def _sorted_stretches(stretches: DataFrame, length: int) -> DataFrame:
    """(leader, digest, spans) with the repeated strings of each stretch, found by suffix sorting."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, parts = [], [], []
        for batch in batches:
            for leader, digest, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                keys.append((leader, digest))
                sizes.append(len(text))
                parts.append(np.minimum(np.frombuffer(text, np.uint8), BORDER - 2) + np.uint8(1))
                parts.append(np.full(1, BORDER, np.uint8))
        if not keys:
            return
        text = np.concatenate(parts)
        parts.clear()
        found = repeated_starts(text, length)
        ends = np.cumsum(np.array(sizes) + 1)
        out = []
        for (leader, digest), size, end in zip(keys, sizes, ends.tolist(), strict=True):
            begin = end - size - 1
            starts = np.zeros(size - length + 3, dtype=np.int8)
            starts[1:-1] = found[begin:begin + size - length + 1]
            edges = np.flatnonzero(np.diff(starts)).tolist()
            if edges:
                out.append((leader, digest, edges))
        for at in range(0, len(out), 10_000):
            columns = list(zip(*out[at:at + 10_000], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.list_(pa.int32()))], ["leader", "digest", "spans"])

    return stretches.mapInArrow(search, "leader long, digest long, spans array<int>")


def _own_texts(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """(leader, digest, text) of chosen stretches, cut from their documents."""
    wanted = chosen.groupBy("at.id", "at.mark").agg(F.collect_list(
        F.struct("at.first", "at.strings", "leader", "digest")).alias("wanted"))
    joined = texts.join(wanted.toDF("doc", "its_mark", "wanted"),
                        F.col("id").eqNullSafe(F.col("doc")) & (F.col("mark") == F.col("its_mark")))
    one = F.col("one")
    return joined.select("text", F.explode("wanted").alias("one")).select(
        one["leader"].alias("leader"), one["digest"].alias("digest"),
        F.substring("text", (one["first"] + 1).cast("int"), one["strings"] + (length - 1)).alias("text"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, part: int = PART) -> DataFrame:
    """(id, mark, spans): begins and ends, in turn, of repeated strings' starts in each text.

    ``texts`` has id, mark (a digest of the text) and text in UTF-8 bytes.
    """
    found = stored(_stretches(texts, length, part), "stretches")
    kinds = stored(found.groupBy("leader", "digest").agg(
        F.count("*").alias("copies"), F.max("spots").alias("spots"),
        F.min(F.struct("id", "mark", "first", "strings")).alias("at")), "kinds")
    shared = kinds.groupBy("leader").agg(F.count("*").alias("others"), F.sum("copies").alias("all")) \
        .where("others > 1")
    # Alone under its leader, a stretch is repeated as a whole or not at all,
    # unless it holds the leader twice.
    unclear = kinds.join(shared, "leader", "left_semi").unionByName(
        kinds.where("copies = 1 and spots > 1").join(shared, "leader", "left_anti"))
    own = stored(_own_texts(texts, unclear, length), "stretch_texts")
    size = own.agg(F.sum(F.length("text"))).collect()[0][0] or 0
    partial = _sorted_stretches(own.repartition(size // TASK_BYTES + 1, "leader"), length)
    whole = kinds.where("copies > 1").select(
        "leader", "digest", F.array(F.lit(0), F.col("at.strings")).alias("spans"))
    repeated = stored(whole.unionByName(partial.join(
        whole, ["leader", "digest"], "left_anti")), "repeated")
    moved = F.transform("spans", lambda edge: edge + F.col("first"))
    return found.select("id", "mark", "first", "leader", "digest").join(repeated, ["leader", "digest"]) \
        .groupBy("id", "mark").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def _without(text: bytes, spans: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """The text less all strings that start in a span, the bytes removed and their runs."""
    begins, ends = np.sort(spans[::2]), np.sort(spans[1::2]) + length - 1
    new = np.concatenate(([True], begins[1:] > ends[:-1]))
    begins, ends = begins[new], ends[np.append(new[1:], True)]
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)],
                                              strict=True))
    return kept, len(text) - len(kept), len(begins)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, part: int = PART,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns one row per input row: the id, ``n_bytes`` of the text in UTF-8,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the other
    bytes joined, as binary: a cut may fall inside a character.  Strings are
    judged on the texts as given, so overlaps and all copies go.  Null texts
    count as empty; texts shorter than ``length`` stay whole, however often they
    occur.  Repeated rows and null ids are documents like others.  An empty
    table gives an empty result; other columns are ignored.  ``part`` must be
    well below ``length`` and changes only the speed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("mark"),
                        text.cast("binary").alias("text"))
    spans = repeated_spans(texts, length, part).toDF("doc", "its_mark", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, edges in zip(batch.column(1), batch.column(2), strict=True):
                whole = value.as_py()
                rows.append((len(whole), *(
                    _without(whole, edges.values.to_numpy(), length) if edges.is_valid
                    else (whole, 0, 0))))
            size, kept, removed, runs = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, pa.int64()) for v in (size, removed, runs)),
                 pa.array(kept, pa.binary())], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, F.col("id").eqNullSafe(F.col("doc")) & (F.col("mark") == F.col("its_mark")),
                      "left").select("id", "text", "spans").mapInArrow(
        cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
