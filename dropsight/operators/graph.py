"""Iterative graph algorithms on edge DataFrames.

Each algorithm runs as a loop of DataFrame joins and aggregations; every
round is checkpointed to the shared checkpoint folder, which cuts the
lineage (a lost executor recomputes one round, not the whole loop) and
keeps plans small.  The loops stop on a global convergence test, one
small aggregate per round.  Graphs are keyed by a ``graph`` column (the
campaign), so all campaigns iterate together.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.sources.storage import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph by min-label propagation.

    ``edges`` has graph, src, dst.  Returns graph, node, component (the
    smallest node of its component).  Each round every node takes the
    smallest label among itself and its neighbours and then that label's own
    label, so labels travel in doubling steps; rounds end when none changes.
    """
    both = edges.select("graph", "src", "dst").unionByName(
        edges.select("graph", F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = _cut(both)
    labels = _cut(both.select("graph", F.col("src").alias("node")).distinct()
                  .withColumn("label", F.col("node")))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), ["graph", "src"]) \
            .groupBy("graph", F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        updated = labels.join(offers, ["graph", "node"], "left").select(
            "graph", "node", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce("offer", "label") < F.col("label")).alias("_changed"))
        updated = _cut(updated)
        if updated.filter("_changed").limit(1).count() == 0:
            return updated.select("graph", "node", F.col("label").alias("component"))
        onward = updated.select("graph", F.col("node").alias("label"), F.col("label").alias("_next"))
        labels = _cut(updated.join(onward, ["graph", "label"]).select(
            "graph", "node", F.col("_next").alias("label")))


def hops_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Least number of directed hops from each graph's source to every reachable node.

    ``edges`` has graph, src, dst; ``sources`` has graph, node.  Breadth-first:
    each round follows the edges out of the newest frontier and keeps nodes
    not reached before.  Returns graph, node, hops (sources are left out).
    """
    edges = _cut(edges.select("graph", "src", "dst").distinct())
    reached = _cut(sources.select("graph", "node", F.lit(0).alias("hops")))
    frontier = reached
    for depth in count(1):
        nxt = frontier.join(edges.withColumnRenamed("src", "node"), ["graph", "node"]) \
            .select("graph", F.col("dst").alias("node")).distinct() \
            .join(reached, ["graph", "node"], "left_anti") \
            .withColumn("hops", F.lit(depth))
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            return reached.filter(F.col("hops") > 0)
        reached = _cut(reached.unionByName(nxt))
        frontier = nxt


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             block: int = 5) -> DataFrame:
    """PageRank per graph over weighted directed edges.

    ``edges`` has graph, src, dst, weight (> 0).  Out-weights are
    normalised; a node without out-edges spreads its score evenly over all
    nodes of its graph.  Scores sum to 1 per graph.  Every round is
    checkpointed; every ``block`` rounds the last round is compared with the
    one before, and the loop stops when no score moved by ``tol`` or more in
    that round.  Returns graph, node, score.
    """
    edges = edges.groupBy("graph", "src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = edges.groupBy("graph", "src").agg(F.sum("weight").alias("_out"))
    norm = _cut(edges.join(out_w, ["graph", "src"]).select(
        "graph", "src", "dst", (F.col("weight") / F.col("_out")).alias("w")))
    nodes = norm.select("graph", F.col("src").alias("node")).unionByName(
        norm.select("graph", F.col("dst").alias("node"))).distinct()
    sizes = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    dangling_nodes = nodes.join(out_w.withColumnRenamed("src", "node"), ["graph", "node"],
                                "left_anti").select("graph", "node", F.lit(True).alias("_dangling"))
    base = _cut(nodes.join(sizes, "graph").join(dangling_nodes, ["graph", "node"], "left").select(
        "graph", "node", "n", F.coalesce("_dangling", F.lit(False)).alias("dangling")))
    dangling = base.filter("dangling").select("graph", "node")

    def step(ranks: DataFrame) -> DataFrame:
        contrib = ranks.withColumnRenamed("node", "src").join(norm, ["graph", "src"]) \
            .groupBy("graph", F.col("dst").alias("node")).agg(
                F.sum(F.col("score") * F.col("w")).alias("_in"))
        spill = ranks.join(dangling, ["graph", "node"]).groupBy("graph").agg(
            F.sum("score").alias("_spill"))
        return base.join(contrib, ["graph", "node"], "left").join(spill, "graph", "left").select(
            "graph", "node",
            ((1 - damping) / F.col("n")
             + damping * (F.coalesce("_in", F.lit(0.0)) + F.coalesce("_spill", F.lit(0.0)) / F.col("n")))
            .alias("score"))

    ranks = _cut(base.select("graph", "node", (F.lit(1.0) / F.col("n")).alias("score")))
    for done in count(1):
        # Each round is materialised once (the next round reads it twice).
        prev, ranks = ranks, _cut(step(ranks))
        if done % block:
            continue
        delta = ranks.join(prev.withColumnRenamed("score", "_old"), ["graph", "node"]) \
            .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")).alias("d")).collect()[0]["d"]
        if delta is None or delta < tol:
            return ranks


def label_communities(links: DataFrame, rounds: int = 50) -> DataFrame:
    """Communities by weighted label propagation: graph, node, label.

    ``links`` has graph, src, dst, weight, each link once and no node linked to
    itself.  Every node starts with its own name as label.  In each round all
    nodes at once take the label with the greatest summed weight among their
    neighbours; a node's present label also counts the weight of its heaviest
    link, and ties go to the smallest label.  Ends when no label changes, or
    after ``rounds``.
    """
    links = _cut(links.select("graph", "src", "dst", "weight"))
    # The rounds shuffle numbers, a fraction of the size of the names.  They are
    # given in sorted order, so that the smallest label has the smallest number.
    names = _cut(links.select("graph", F.col("src").alias("node")).unionByName(
        links.select("graph", F.col("dst").alias("node"))).distinct()
        .orderBy("graph", "node").withColumn("id", F.monotonically_increasing_id()))
    for end in ("src", "dst"):
        links = links.join(names.select("graph", F.col("node").alias(end), F.col("id").alias(f"_{end}")),
                           ["graph", end])
    links = _cut(links.select(F.col("_src").alias("src"), F.col("_dst").alias("dst"), "weight"))
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    # A node's link to itself carries the vote for its present label.
    own = both.groupBy("src").agg(F.max("weight").alias("weight")).withColumn("dst", F.col("src"))
    votes = _cut(both.unionByName(own))
    labels = _cut(own.select(F.col("src").alias("node"), F.col("src").alias("label"),
                             F.lit(None).cast("long").alias("before")))
    for done in range(1, rounds + 1):
        itself = F.col("src") == F.col("dst")
        tally = labels.withColumnRenamed("node", "src").join(votes, "src") \
            .groupBy(F.col("dst").alias("node"), "label").agg(
                F.sum("weight").alias("weight"), F.max(F.when(itself, F.col("label"))).alias("now"),
                F.max(F.when(itself, F.col("before"))).alias("before"))
        labels = _cut(tally.groupBy("node").agg(
            F.min(F.struct((-F.col("weight")).alias("order"), "label"))["label"].alias("label"),
            F.max("now").alias("before"), F.max("before").alias("earlier")))
        moved = labels.agg(F.count_if(F.col("label") != F.col("before")).alias("now"),
                           F.count_if(~F.col("label").eqNullSafe(F.col("earlier"))).alias("twice")).first()
        if not moved["now"]:
            break
        if not moved["twice"]:
            # Labels go back and forth from here on, so the last round's are known.
            if (rounds - done) % 2:
                labels = labels.withColumn("label", F.col("before"))
            break
        labels = labels.drop("earlier")
    chosen = names.select(F.col("id").alias("label"), F.col("node").alias("name"))
    return names.join(labels.select(F.col("node").alias("id"), "label"), "id").join(chosen, "label") \
        .select("graph", "node", F.col("name").alias("label"))
