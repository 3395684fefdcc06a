"""Exact duplicates through a cuckoo-filter index of text digests.

Documents are equal when their texts are identical after lower-casing A-Z.
The index is spread over tasks by digest.  Each task keeps a cuckoo filter
over the digests it is responsible for: a short fingerprint says "never seen"
or "maybe seen", and a "maybe" is settled against the full digest stored for
the same bucket.  Digests can be withdrawn again, and a filter that runs full
is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.llm.tables import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLOTS = 4
MAX_MOVES = 200
ENTRY = "digest binary, keep_id long, copies long"


class CuckooIndex:
    """Live digests with the row that stays and the number of copies.

    Every digest has two candidate buckets of four slots.  ``_marks`` holds
    the 16-bit fingerprints that a lookup compares first, ``_rows`` the number
    of the stored entry behind each slot.
    """

    def __init__(self, buckets: int = 256) -> None:
        self._entries: list[list | None] = []
        self._free: list[int] = []
        self._reset(buckets)

    def __len__(self) -> int:
        return len(self._entries) - len(self._free)

    def _reset(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._marks = [0] * (buckets * SLOTS)
        self._rows = [0] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self._mask

    def _slot(self, digest: bytes) -> int:
        """The slot of a stored digest, or -1."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._marks[slot] == mark and self._entries[self._rows[slot]][0] == digest:
                    return slot
        return -1

    def _place(self, row: int) -> bool:
        """Give an entry a slot, moving others to their second bucket if need be."""
        mark, bucket, second = self._places(self._entries[row][0])
        for move in range(MAX_MOVES):
            for b in (bucket, second) if move == 0 else (bucket,):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self._marks[slot]:
                        self._marks[slot], self._rows[slot] = mark, row
                        return True
            slot = bucket * SLOTS + move % SLOTS
            mark, self._marks[slot] = self._marks[slot], mark
            row, self._rows[slot] = self._rows[slot], row
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        """Rebuild from the stored digests at twice the size until all fit."""
        buckets = self._mask + 1
        placed = False
        while not placed:
            buckets *= 2
            self._reset(buckets)
            placed = all(self._place(i) for i, entry in enumerate(self._entries) if entry)

    def insert(self, digest: bytes, keep_id: int, copies: int = 1) -> None:
        """Add copies of a text; the largest id of all of them stays."""
        slot = self._slot(digest)
        if slot >= 0:
            entry = self._entries[self._rows[slot]]
            entry[1] = max(entry[1], keep_id)
            entry[2] += copies
            return
        entry = [digest, keep_id, copies]
        if self._free:
            row = self._free.pop()
            self._entries[row] = entry
        else:
            row = len(self._entries)
            self._entries.append(entry)
        if not self._place(row):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Withdraw a text; false when it was not in the index."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        row = self._rows[slot]
        self._marks[slot] = 0
        self._entries[row] = None
        self._free.append(row)
        return True

    def __contains__(self, digest: bytes) -> bool:
        return self._slot(digest) >= 0

    def entries(self) -> list[list]:
        return [entry for entry in self._entries if entry]


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.unhex(F.sha2(F.encode(lowered, "UTF-8"), 256))


def _copies_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest and batch, so a text with very many copies stays small."""
    for rows in batches:
        grouped = rows.groupby("digest", sort=False).agg(keep_id=("keep_id", "max"),
                                                         copies=("copies", "sum"))
        yield grouped.reset_index()


def _apply_changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = CuckooIndex()
    for rows in batches:
        for digest, keep_id, copies in zip(rows["digest"], rows["keep_id"], rows["copies"],
                                           strict=True):
            if copies:
                index.insert(bytes(digest), int(keep_id), int(copies))
            else:
                index.delete(bytes(digest))
    live = index.entries()
    for at in range(0, len(live), 50_000):
        yield pd.DataFrame(live[at:at + 50_000], columns=["digest", "keep_id", "copies"])


def update_index(added: DataFrame, index: DataFrame | None = None,
                 withdrawn: DataFrame | None = None) -> DataFrame:
    """The live digests after withdrawing some texts and adding others.

    ``added`` has (digest, keep_id); ``index`` is an earlier result of this
    function and ``withdrawn`` has the digests to remove from it before the
    new rows are added.  Withdrawing an unknown digest changes nothing.
    Returns one row per live digest: digest, keep_id (largest id), copies.
    """
    fresh = (added.select("digest", "keep_id", F.lit(1).cast("long").alias("copies"))
             .mapInPandas(_copies_in_batches, ENTRY))
    changes = fresh.withColumn("step", F.lit(2))
    if index is not None:
        changes = changes.unionByName(
            index.select("digest", "keep_id", "copies").withColumn("step", F.lit(0)))
    if withdrawn is not None:
        gone = withdrawn.select("digest", F.lit(0).cast("long").alias("keep_id"),
                                F.lit(0).cast("long").alias("copies"))
        changes = changes.unionByName(gone.withColumn("step", F.lit(1)))
    return (changes.repartition("digest").sortWithinPartitions("step")
            .select("digest", "keep_id", "copies").mapInPandas(_apply_changes, ENTRY))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Mark, for every document, the equal document that stays.

    Returns one row per input row: the id, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.  Null texts equal the
    empty text.  A repeated id counts as another copy.  Rows with a null id
    come back with ``kept`` false unless all their copies lack an id too, in
    which case ``keep_id`` is null.  An empty table gives an empty result;
    other columns are ignored.
    """
    missing = -(2 ** 63)
    digests = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                 text_digest(F.col(text_col)).alias("digest")), "digests")
    index = update_index(digests.select(
        "digest", F.coalesce("doc_id", F.lit(missing)).alias("keep_id")))
    keep = F.when(F.col("keep_id") != missing, F.col("keep_id"))
    return digests.join(index, "digest").select(
        F.col("doc_id").alias(id_col), keep.alias("keep_id"), F.col("copies").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
