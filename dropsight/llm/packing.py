"""Pack token sequences into fixed windows with next to no padding.

Long documents give full windows and one rest.  How many pieces of each length
there are decides the plan: for one window at a time, a subset-sum over the
remaining lengths (one bit per reachable total) finds the multiset that comes
closest to the capacity.  It is repeated while its lengths last, and a gap that
it leaves is filled with the beginning of one more piece.  Only the last pieces,
too few for a full window, are laid end to end in smaller ones.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.llm.tables import stored

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_DOCUMENT = 0


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE file (its JSON text)."""
    spec = json.loads(definition)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*shown}))}
    return tiktoken.Encoding(
        "byte_level", pat_str=SPLIT,
        mergeable_ranks={bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items()},
        special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})


_LOADED: dict[int, tiktoken.Encoding] = {}


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_col: str,
                     text_col: str) -> DataFrame:
    """Cut each document's ids into full windows and one rest.

    ``task`` and ``nth`` number the pieces of equal length within each task.
    ``ids`` has two bytes an id if all ids of the vocabulary fit, else four:
    pieces are stored and shuffled, and these are most of their size.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(definition.value)
        if key not in _LOADED:
            _LOADED[key] = byte_level_encoding(definition.value)
        encoding, task = _LOADED[key], TaskContext.get().partitionId()
        kind = "<u2" if encoding.max_token_value < 1 << 16 else "<u4"
        seen: dict[int, int] = defaultdict(int)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["id"], rows["text"], strict=True):
                ids = encoding.encode(text, allowed_special="all")
                ids.append(END_OF_DOCUMENT)
                data = np.array(ids, dtype=kind)
                for start in range(0, len(ids), capacity):
                    length = min(capacity, len(ids) - start)
                    out.append((doc_id, start, length, data[start:start + length].tobytes(),
                                len(ids), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(out, columns=["id", "start", "length", "ids", "doc_tokens",
                                             "task", "nth"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "id long, start long, length long, ids binary, "
                                 "doc_tokens long, task long, nth long")


@dataclass
class Plan:
    """Where the n-th piece of each length goes.

    ``runs[length]`` lists (first piece, pieces per window, first window,
    offset in the window, cut) of each multiset that uses the length.  Where
    ``cut`` is (size, n), only that many ids of each piece go there, and what
    is left of them counts as pieces of its own length from the n-th on.
    Pieces from ``loose_from[length]`` on lie end to end from
    ``loose_at[length]``, and windows for them start at ``loose_window``.
    """

    capacity: int
    runs: dict[int, list[tuple[int, int, int, int, tuple[int, int] | None]]] = field(
        default_factory=dict)
    loose_from: dict[int, int] = field(default_factory=dict)
    loose_at: dict[int, int] = field(default_factory=dict)
    loose_window: int = 0
    loose_total: int = 0

    def places(self, length: int, n: int) -> list[tuple[int, int, int, int]]:
        """(window, offset, first id in the piece, ids) of each part of a piece."""
        parts, done = [], 0
        while n < self.loose_from.get(length, n + 1):
            runs = self.runs[length]
            first, each, window, offset, cut = runs[bisect_right(runs, n, key=lambda r: r[0]) - 1]
            nth = n - first
            if cut is None:
                return [*parts, (window + nth // each, offset + nth % each * length, done, length)]
            size, rest = cut
            parts.append((window + nth, offset, done, size))
            length, n, done = length - size, rest + nth, done + size
        at = self.loose_at[length] + (n - self.loose_from[length]) * length
        end = at + length
        while at < end:
            window, begin, border = self._loose_window(at)
            size = min(end, border) - at
            parts.append((window, at - begin, done, size))
            at, done = at + size, done + size
        return parts

    def _loose_window(self, at: int) -> tuple[int, int, int]:
        """Window around a position of the loose pieces; their sizes are powers of two."""
        begin, window = 0, self.loose_window
        while True:
            size = 1 << (self.loose_total - begin).bit_length() - 1
            if at < begin + size:
                return window, begin, begin + size
            begin, window = begin + size, window + 1


def fullest_window(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of remaining lengths whose total comes closest to the capacity.

    It holds the longest remaining piece, so awkward lengths are used early.
    Bit t of ``reach`` says that total t can be made; the states before each
    length lead back to how often each was used.
    """
    longest = max(left)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reach, states = 1, []
    for length in sorted(left, reverse=True):
        count = min(left[length] - (length == longest), room // length)
        if count <= 0:
            continue
        states.append((length, count, reach))
        step = 1
        while count:
            step = min(step, count)
            reach |= reach << (length * step) & mask
            count -= step
            step *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    used = defaultdict(int, {longest: 1})
    for length, count, before in reversed(states):
        taken = next(k for k in range(count + 1)
                     if total >= k * length and before >> (total - k * length) & 1)
        if taken:
            used[length] += taken
            total -= taken * length
    return dict(used)


def plan_windows(counts: dict[int, int], capacity: int) -> Plan:
    """Plan all windows from the number of pieces of each length.

    Each multiset is repeated until one of its lengths has fewer pieces left
    than it needs, so there are at most some thousand multisets, whatever the
    number of pieces.  A gap is smaller than every piece that is left, so the
    beginning of one of them fills it.
    """
    left = defaultdict(int, {length: n for length, n in counts.items() if n})
    known, used = defaultdict(int, left), defaultdict(int)
    plan, window = Plan(capacity), 0
    while left:
        chosen = fullest_window(left, capacity)
        gap = capacity - sum(length * n for length, n in chosen.items())
        cut = max((length for length, n in left.items() if n > chosen.get(length, 0)), default=0) \
            if gap else 0
        if gap and not cut:
            break
        times = min(left[length] // (chosen.get(length, 0) + (length == cut))
                    for length in {*chosen, cut} - {0})
        uses = [(length, n, None) for length, n in sorted(chosen.items(), reverse=True)]
        if cut:
            uses.append((cut, 1, (gap, known[cut - gap])))
        offset = 0
        for length, n, rest in uses:
            plan.runs.setdefault(length, []).append((used[length], n, window, offset, rest))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        if cut:
            known[cut - gap] += times
            left[cut - gap] += times
        window += times
    plan.loose_window = window
    for length, n in sorted(left.items(), reverse=True):
        plan.loose_from[length], plan.loose_at[length] = used[length], plan.loose_total
        plan.loose_total += length * n
    return plan


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents, each closed by id 0, into sequences of ``capacity`` ids.

    ``vocabulary`` is the path of a byte-level BPE file as the driver sees it.
    Returns one row per piece: the id, ``start`` (ids of the document before
    it), ``ids`` (binary, little-endian unsigned 32-bit), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Every sequence is full
    but for the last few, whose sizes are powers of two.  Null and empty texts
    give the closing id alone; rows with a repeated or null id are packed like
    others; an empty table gives no rows; other columns are ignored.
    """
    pieces = stored(tokenized_pieces(docs, vocabulary, capacity, id_col, text_col), "pieces")
    per_task = pieces.groupBy("length", "task").count()
    # At most ``capacity`` rows, whatever the number of documents.
    counts = {r["length"]: r["n"] for r in
              per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_windows(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    first = per_task.select("length", "task",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, start, length, ids, doc_tokens, n in rows.itertuples(index=False):
                ids = np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4").tobytes()
                for window, offset, skip, size in plan.places(length, n):
                    out.append((doc_id, start + skip, ids[4 * skip:4 * (skip + size)], size,
                                doc_tokens, window, offset))
            yield pd.DataFrame(out, columns=[id_col, "start", "ids", "length", "doc_tokens",
                                             "sequence_id", "offset"])

    numbered = pieces.join(first, ["length", "task"]).select(
        "id", "start", "length", "ids", "doc_tokens", (F.col("nth") + F.col("first")).alias("n"))
    return numbered.mapInPandas(place, f"`{id_col}` long, start long, ids binary, length long, "
                                       "doc_tokens long, sequence_id long, offset long")
