"""Groups of linked rows, found without comparing all pairs of a bucket.

Candidates share a bucket.  First every member is compared with one central
member of the bucket, which joins large groups of copies at linear cost.  Only
members that are still outside the group of that central member are then
compared with the rest of the bucket, so no link between different groups is
lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.llm.tables import stored

Near = Callable[[Column, Column], Column]
Confirm = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Union of linked nodes: (node, component), the component's smallest node.

    ``edges`` has columns a and b of any sortable type.  In each round every
    node moves to the first of its neighbours in an order that changes from
    round to round, and edges follow; a chain of n nodes needs about log n
    rounds.  Minima are aggregated before the shuffle and joins can be split,
    so a node with very many edges does not burden one task.  Nodes without
    an edge to another node are left out.
    """
    left = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        def place(node: Column, turn: int = len(moves)) -> Column:
            order = F.xxhash64(node, F.lit(turn)) if turn else F.lit(0).cast("long")
            return F.struct(order.alias("order"), node.alias("node"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(place(F.col("b"))).alias("to"))
                       .select("node", F.least("to", place(F.col("node")))["node"].alias("to")),
                       "moves")
        moves.append(moved)
        for end in ("a", "b"):
            left = left.join(moved.withColumnRenamed("node", end), end).drop(end) \
                       .withColumnRenamed("to", end)
        left = stored(left.where("a <> b").distinct(), "edges")
    if not moves:
        return left.toDF("node", "component")
    labels = moves[0].withColumnRenamed("to", "label")
    for moved in moves[1:]:
        step = moved.select(F.col("node").alias("label"), "to")
        labels = labels.join(step, "label", "left").select(
            "node", F.coalesce("to", "label").alias("label"))
    labels = stored(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return stored(labels.join(smallest, "label").select("node", "component"), "groups")


def linked_groups(nodes: DataFrame, near: Near, confirm: Confirm) -> DataFrame:
    """Components of the links among nodes that share a bucket: (node, component).

    ``nodes`` is a stored table of (node, buckets, sketch).  ``near`` compares
    two sketches inside the join and should only turn down pairs that are no
    links; ``confirm`` gets distinct pairs (a, b) and returns those that are
    links.  Nodes without a link are left out.
    """
    sketches = nodes.select("node", "sketch")
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
    shared = stored(members.join(sizes, "bucket"), "shared")
    # The original of many copies meets more of them than any copy does, so
    # the node with the most bucket mates makes the best centre.
    mates = stored(shared.groupBy("node").agg(F.sum("n").alias("mates")), "mates")
    heads = stored(shared.join(mates, "node").groupBy("bucket").agg(
        F.max(F.struct("mates", "node"))["node"].alias("head")), "heads")
    central = shared.join(heads, "bucket").where(F.col("head") != F.col("node")).select(
        F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    first = confirm(central.join(sketches.toDF("a", "a_sketch"), "a")
                    .join(sketches.toDF("b", "b_sketch"), "b")
                    .where(near(F.col("a_sketch"), F.col("b_sketch"))).select("a", "b"))
    groups = connected_components(first)

    of_head = heads.join(groups.toDF("head", "main"), "head", "left")
    # Central members are compared with everyone already, so only buckets
    # with two more members can hold further links.
    placed = stored(
        shared.where("n > 2").join(groups.toDF("node", "own"), "node", "left")
        .join(of_head, "bucket").where(F.col("node") != F.col("head"))
        .select("bucket", "node", F.coalesce("own", "node").alias("own"),
                F.coalesce("main", "head").alias("main")), "placed")
    open_buckets = placed.where("own <> main").select("bucket").distinct()
    placed = stored(placed.join(open_buckets, "bucket", "left_semi").join(sketches, "node"),
                    "open")
    outside = placed.where("own <> main").select(
        "bucket", F.col("node").alias("a"), F.col("sketch").alias("a_sketch"),
        F.col("own").alias("a_own"))
    rest = outside.join(placed, "bucket").where(
        (F.col("a_own") != F.col("own"))
        & ((F.col("own") == F.col("main")) | (F.col("a") < F.col("node")))
        & near(F.col("a_sketch"), F.col("sketch")))
    second = stored(confirm(rest.select(F.least("a", "node").alias("a"),
                                        F.greatest("a", "node").alias("b")).distinct()), "links")
    if second.isEmpty():
        return groups
    return connected_components(second.unionByName(
        groups.select(F.col("component").alias("a"), F.col("node").alias("b"))))
