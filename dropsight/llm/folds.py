"""Which labelled rows may be learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by the CRC-32 of the id's text, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, half of them of each class if possible.

    The rows come from outside the held-out third, in an order fixed by a hash
    of the id.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
                          & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id")).limit(most // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")
