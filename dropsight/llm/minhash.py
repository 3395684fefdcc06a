"""Near-duplicate documents by SuperMinHash signatures and banding.

A SuperMinHash signature gives every element a random permutation of the
signature's places: in step j an element offers the value j plus a fraction
to the next place of its permutation.  Places are therefore covered evenly,
which lowers the variance, and a document is finished as soon as no place can
still improve, after very few steps when it has many shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.llm.linking import linked_groups
from dropsight.llm.tables import stored
from dropsight.llm.words import hashed_words, mixed, shingles

BANDS, ROWS = 32, 5
PLACES = BANDS * ROWS
# Of 160 signature bits, sets with similarity 0.8 differ in 16 on average;
# over 36 different bits are more than five standard deviations away.
MOST_BITS = 36
# Each shingle flips one of these bits, so two documents differ in at most as
# many bits as there are shingles that only one of them has.
PARITY_BITS = 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.arange(1, PLACES + 1, dtype=np.uint64) * _STEP
_BLOCK = 2048


def super_minhash(elements: np.ndarray) -> np.ndarray:
    """Signature of a set of 64-bit hashes: ``PLACES`` values."""
    best = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(elements), _BLOCK):
        own = elements[at:at + _BLOCK]
        index = np.arange(len(own))
        order = np.tile(np.arange(PLACES, dtype=np.int16), (len(own), 1))
        for j in range(PLACES):
            if int(best.max()) >> 48 < j:
                break
            chance = mixed(own + _SALTS[j])
            pick = j + (chance % np.uint64(PLACES - j)).astype(np.int64)
            place = order[index, pick]
            order[index, pick] = order[:, j]
            np.minimum.at(best, place, np.uint64(j << 48) | (mixed(chance) >> np.uint64(16)))
    return best


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = mixed(keys * _STEP + row)
    return keys


_SKETCH = pa.schema([("node", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                     ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


def _row_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text."""
    for words in hashed_words(texts):
        hashes, rows = shingles(words, size)
        ends = np.cumsum(np.bincount(rows, minlength=words.last - words.first))
        begin = 0
        for row, end in enumerate(ends.tolist()):
            yield words.first + row, np.unique(hashes[begin:end])
            begin = end


def shingle_sketches(docs: DataFrame, size: int) -> DataFrame:
    """Set size, key of the whole set, band keys and a sketch of each document.

    The sketch holds 160 signature bits in three numbers, the set size, and
    the parity bits.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands, bits = [], [], [], []
            for _, found in _row_sets(batch.column("text"), size):
                counts.append(len(found))
                if not len(found):
                    keys.append(None)
                    bands.append([])
                    bits.append([])
                    continue
                keys.append(mixed(found).sum().tobytes() + mixed(found ^ _STEP).sum().tobytes())
                signature = super_minhash(found)
                bands.append(_band_keys(signature).view(np.int64))
                padded = np.zeros(192, dtype=np.uint8)
                padded[:PLACES] = mixed(signature) & np.uint64(1)
                odd = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64),
                                  minlength=PARITY_BITS) & 1
                bits.append(np.concatenate((np.packbits(padded).view(np.int64), [len(found)],
                                            np.packbits(odd.astype(np.uint8)).view(np.int64))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                schema=_SKETCH)

    return docs.mapInArrow(sketch, "node long, n_shingles long, set_key binary, "
                                   "bands array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each document: (node, items)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                items = [found.view(np.int64) for _, found in _row_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(items, pa.list_(pa.int64()))],
                    names=["node", "items"])

    return docs.mapInArrow(sets, "node long, items array<long>")


def _may_be_near(percent: int) -> Callable[[Column, Column], Column]:
    """Few signature bits differ, and few enough parity bits for a link."""
    def different(a: Column, b: Column, places: range) -> Column:
        return sum(F.bit_count(a[k].bitwiseXOR(b[k])) for k in places)

    def near(a: Column, b: Column) -> Column:
        # Sets with similarity s share all but (1 - s) / (1 + s) of their summed sizes.
        parity = different(a, b, range(4, 4 + PARITY_BITS // 64))
        return ((F.least(a[3], b[3]) * 100 >= F.greatest(a[3], b[3]) * percent)
                & (different(a, b, range(3)) <= MOST_BITS)
                & (parity * (100 + percent) <= (a[3] + b[3]) * (100 - percent)))
    return near


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct runs of ``size`` words; a shorter text
    is one run; a text without words is linked with nothing.  Candidates share
    one of 32 bands of five signature values (a pair at similarity 0.8 is
    missed with a chance of 3 in a million) and are confirmed on full sets.
    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (the id is
    the component's).  Null texts count as empty; rows with a null id are
    returned with a null component and not kept; ids are expected to be unique (of
    a repeated id, any one of its texts is compared); other columns are
    ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("node"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = stored(shingle_sketches(rows, size), "sketches")
    with_words = sketches.where("node is not null and set_key is not null")
    # Documents with equal sets are one node from here on.
    same = stored(with_words.groupBy("set_key").agg(F.min("node").alias("head")), "same_sets")
    nodes = stored(with_words.join(same.select(F.col("head").alias("node"), "set_key"),
                                   ["node", "set_key"], "left_semi")
                   .select("node", F.col("bands").alias("buckets"), "sketch"), "nodes")

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = rows.join(ids, "node", "left_semi")
        sets = stored(shingle_sets(texts, size).dropDuplicates(["node"]), "sets")
        common = F.size(F.array_intersect("a_items", "b_items"))
        total = F.size("a_items") + F.size("b_items")
        return (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("a_items")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("items").alias("b_items")), "b")
                .where(common * 100 >= (total - common) * percent).select("a", "b"))

    groups = linked_groups(nodes, _may_be_near(percent), confirm)
    heads = same.join(groups.withColumnRenamed("node", "head"), "head", "left").select(
        "set_key", F.coalesce("component", "head").alias("component"))
    component = F.coalesce("component", "node")
    return sketches.join(stored(heads, "heads"), "set_key", "left").select(
        F.col("node").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(False)).alias("kept"))
