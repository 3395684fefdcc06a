"""Pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance threshold.  Vectors of one
label are cut into shells by their distance from a fixed direction; links can
only lie within a shell or between neighbouring ones.  Each pair of chunks is
one row of work: two cover trees (nested levels with halving radii) are walked
together, and pairs of nodes too far apart for their covering radii are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.llm.linking import connected_components
from dropsight.llm.tables import stored

CHUNK = 4000
SMALLEST_RADIUS = 0.05
# Points of a leaf, compared with those of another leaf in one product.
LEAF = 64
_SLACK = 1e-7


class CoverTree:
    """Nodes with a center, a covering radius and children; leaves have points."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.center: list[int] = []
        self.radius: list[float] = []
        self.children: list[np.ndarray] = []
        self.members: list[np.ndarray] = []
        self._add(0, np.arange(len(points)), self._far(0, np.arange(len(points))), 1.0)

    def _far(self, center: int, members: np.ndarray) -> np.ndarray:
        cosine = self.points[members] @ self.points[center]
        return np.sqrt(np.maximum(2 - 2 * cosine, 0))

    def _add(self, center: int, members: np.ndarray, far: np.ndarray, radius: float) -> int:
        """Add a node over ``members``; its children cover them with balls of ``radius``."""
        node = len(self.center)
        self.center.append(center)
        self.radius.append(float(far.max(initial=0)))
        self.children.append(np.zeros(0, dtype=np.int64))
        self.members.append(members)
        if len(members) <= LEAF:
            return node
        children, few, left = [], [], members
        if self.radius[node] <= SMALLEST_RADIUS:
            few, left = [members], members[:0]
        while radius >= self.radius[node] > 0:
            radius /= 2
        while len(left):
            far = self._far(left[0], left)
            near = far <= radius
            near[0] = True
            if near.sum() > LEAF:
                children.append(self._add(left[0], left[near], far[near], radius / 2))
            else:
                few.append(left[near])
            left = left[~near]
        # Small balls share leaves, or a dense group would be compared point by point.
        rest = np.concatenate(few) if few else left
        for k in range(0, len(rest), LEAF):
            block = rest[k:k + LEAF]
            children.append(self._add(block[0], block, self._far(block[0], block), radius / 2))
        self.children[node] = np.array(children)
        return node


def close_pairs(one: CoverTree, two: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (in ``one`` and ``two``) with at least that cosine, in blocks."""
    reach = np.sqrt(2 - 2 * cosine) + _SLACK
    radius_one, radius_two = np.array(one.radius), np.array(two.radius)
    center_one, center_two = np.array(one.center), np.array(two.center)
    todo = [(np.array([0]), np.array([0]))]
    while todo:
        left, right = todo.pop()
        far = np.sqrt(np.maximum(
            2 - 2 * one.points[center_one[left]] @ two.points[center_two[right]].T, 0))
        for a, b in np.argwhere(far <= radius_one[left][:, None] + radius_two[right] + reach):
            a, b = left[a], right[b]
            below_a, below_b = one.children[a], two.children[b]
            if not len(below_a) and not len(below_b):
                own, other = one.members[a], two.members[b]
                i, j = np.nonzero(one.points[own] @ two.points[other].T >= cosine)
                if len(i):
                    yield own[i], other[j]
                continue
            below_a = below_a if len(below_a) else np.array([a])
            below_b = below_b if len(below_b) else np.array([b])
            todo += [(below_a[k:k + 1000], below_b) for k in range(0, len(below_a), 1000)]


class Groups:
    """Groups of linked points, and as few of the links as keep them together."""

    def __init__(self, size: int) -> None:
        self.group = np.arange(size)
        self.edges: list[tuple[int, int]] = []

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            apart = self.group[i] != self.group[j]
            i, j = i[apart], j[apart]
            if not len(i):
                return
            self.edges.append((int(i[0]), int(j[0])))
            self.group[self.group == self.group[i[0]]] = self.group[j[0]]


def _unit_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scale to length 1 in double precision; drop vectors that have no direction."""
    for rows in batches:
        out = []
        for node, label, values in zip(rows["node"], rows["label"], rows["values"], strict=True):
            vector = np.array([np.nan if v is None else v for v in values], dtype=np.float64)
            largest = np.abs(vector).max(initial=0)
            if not len(vector) or not np.isfinite(largest) or largest == 0:
                continue
            vector = vector / largest
            vector /= np.linalg.norm(vector)
            # Distance from the main diagonal direction, which all tasks share.
            away = np.sqrt(max(2 - 2 * vector.sum() / np.sqrt(len(vector)), 0))
            out.append((node, label, len(vector), away, vector.tobytes()))
        yield pd.DataFrame(out, columns=["node", "label", "size", "away", "vector"])


def linked_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Count each vector's links and name its group.

    Vectors are linked when their labels are equal and not null and their
    cosine is at least ``cosine``.  Returns one row per input row: the id,
    ``n_links``, ``component_id`` (smallest id reachable by links, itself
    included) and ``kept``.  Vectors that are null, empty, zero or hold null or
    non-finite components are linked with nothing, nor are vectors of different
    length.  Rows with a null id come back with a null component and not kept;
    ids are expected to be unique; an empty table gives no rows; other columns
    are ignored.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK
    ids = vectors.select(F.col(id_col).cast("long").alias("node"), F.col(label_col).alias("label"),
                         F.col(vector_col).cast("array<double>").alias("values"))
    units = stored(ids.dropna().mapInPandas(
        _unit_vectors, "node long, label long, size int, away double, vector binary"), "units")
    # Equal vectors are one point that counts as often as it occurs.
    points = stored(units.groupBy("label", "size", "vector").agg(
        F.min("node").alias("head"), F.count("*").alias("copies"), F.first("away").alias("away"))
        .withColumn("shell", F.floor(F.col("away") / reach)), "points")
    sizes = points.groupBy("label", "size", "shell").agg(
        F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"))
    chunks = stored(
        points.join(sizes, ["label", "size", "shell"])
        .withColumn("part", F.pmod(F.xxhash64("head"), "parts"))
        .groupBy("label", "size", "shell", "part").agg(
            F.collect_list(F.struct("head", "copies", "vector")).alias("points")), "chunks")
    names = ["label", "size", "shell", "part"]
    key = chunks.select(*names)
    other = key.select("label", "size", F.col("shell").alias("shell2"), F.col("part").alias("part2"))
    pairs = key.join(other, ["label", "size"]).where(
        ((F.col("shell2") == F.col("shell")) & (F.col("part2") >= F.col("part")))
        | (F.col("shell2") == F.col("shell") + 1))
    work = pairs.join(chunks, names).join(
        chunks.select("label", "size", F.col("shell").alias("shell2"), F.col("part").alias("part2"),
                      F.col("points").alias("points2")), ["label", "size", "shell2", "part2"]) \
        .select("points", "points2", ((F.col("shell") == F.col("shell2"))
                                      & (F.col("part") == F.col("part2"))).alias("same"))

    def unpack(points: list) -> tuple[np.ndarray, np.ndarray, CoverTree]:
        return (np.array([p["head"] for p in points]), np.array([p["copies"] for p in points]),
                CoverTree(np.stack([np.frombuffer(p["vector"]) for p in points])))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for points, points2, same in rows.itertuples(index=False):
                heads, copies, tree = unpack(points)
                heads2, copies2, tree2 = (heads, copies, tree) if same else unpack(points2)
                links, links2 = np.zeros(len(heads), np.int64), np.zeros(len(heads2), np.int64)
                second = 0 if same else len(heads)
                groups = Groups(second + len(heads2))
                for i, j in close_pairs(tree, tree2, cosine):
                    if same:
                        other = i != j
                        i, j = i[other], j[other]
                    np.add.at(links, i, copies2[j])
                    if not same:
                        np.add.at(links2, j, copies[i])
                    groups.join(i, j + second)
                found = pd.DataFrame({"a": np.concatenate((heads, heads2)),
                                      "n": np.concatenate((links, links2))})
                yield found[found["n"] > 0].assign(b=None)[["a", "b", "n"]]
                if groups.edges:
                    either = heads if same else np.concatenate((heads, heads2))
                    a, b = either[np.array(groups.edges)].T
                    yield pd.DataFrame({"a": a, "b": b, "n": 0})

    spark = vectors.sparkSession
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        found = stored(work.mapInPandas(link, "a long, b long, n long"), "vector_links")
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    counts = found.where("b is null").groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    of_point = stored(
        points.join(counts, "head", "left").join(groups.withColumnRenamed("node", "head"), "head", "left")
        .select("label", "size", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1)
                .alias("n_links"), F.coalesce("component", "head").alias("component")), "linked")
    of_node = units.join(of_point, ["label", "size", "vector"]).select("node", "n_links", "component")
    component = F.coalesce("component", "node")
    return ids.select("node").join(of_node, "node", "left").select(
        F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(False)).alias("kept"))
