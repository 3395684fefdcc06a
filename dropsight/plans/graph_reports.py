"""Transfer-graph reports: recipient clusters, hop distances and hub ranking.

Edges are built with joins and aggregations from the clean curated
transfers; the iterative algorithms live in :mod:`dropsight.operators.graph`
and run for all campaigns at once (the campaign is the graph key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from dropsight.campaigns import CampaignSet
from dropsight.operators.cohort import campaign_token_rows, direct_positions
from dropsight.operators.graph import connected_components, hops_from, pagerank
from dropsight.sources.storage import ensure_checkpoint_dir


def cohort_transfer_clusters(transfers: DataFrame, campaigns: CampaignSet,
                             lookback_days: int = 30) -> DataFrame:
    """Recipients linked by transfers of any token among themselves, as components.

    The distributor is no member: its claims would link all recipients.
    """
    members = direct_positions(transfers, campaigns, exclude_distributor=True, keep_null_receiver=False) \
        .select("campaign_id", "wallet")
    dim = campaigns.dimension.select("campaign_id", F.col("chain").alias("_cc"), "claim_start",
                                     "observe_end")
    pruned = campaigns.prune(transfers, 
        "block_timestamp", "claim", "observe", pad_days=lookback_days)
    back = F.expr(f"INTERVAL {lookback_days} DAYS")
    rows = pruned.join(dim, (F.col("chain") == F.col("_cc"))
                       & F.col("block_timestamp").between(F.col("claim_start") - back,
                                                          F.col("observe_end")))
    pairs = rows.filter(F.col("to_address").isNotNull()
                        & (F.col("from_address") != F.col("to_address"))) \
        .select("campaign_id", F.col("from_address").alias("src"), F.col("to_address").alias("dst")) \
        .distinct()
    pairs = pairs.join(members.withColumnRenamed("wallet", "src"), ["campaign_id", "src"], "left_semi") \
        .join(members.withColumnRenamed("wallet", "dst"), ["campaign_id", "dst"], "left_semi")
    comps = connected_components(pairs.withColumnRenamed("campaign_id", "graph"))
    sizes = comps.groupBy("graph", "component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, ["graph", "component"]).filter(F.col("cluster_size") >= 2).select(
        F.col("graph").alias("campaign_id"), F.col("node").alias("wallet"),
        F.col("component").alias("cluster_id"), "cluster_size")


def _token_edges(transfers: DataFrame, campaigns: CampaignSet, *kinds: str) -> DataFrame:
    return campaign_token_rows(transfers, campaigns, "block_timestamp", *kinds)


def hops_from_distributor(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Least number of token-transfer hops from the distributor to each reached wallet."""
    rows = _token_edges(transfers, campaigns, "claim", "observe").filter(
        F.col("block_timestamp").between(F.col("claim_start"), F.col("observe_end"))
        & F.col("to_address").isNotNull())
    edges = rows.select(F.col("campaign_id").alias("graph"), F.col("from_address").alias("src"),
                        F.col("to_address").alias("dst"))
    sources = campaigns.dimension.select(F.col("campaign_id").alias("graph"),
                                         F.col("distributor").alias("node"))
    reached = hops_from(edges, sources)
    received = rows.groupBy("campaign_id", F.col("to_address").alias("wallet")).agg(
        F.sum("raw_amount").cast("decimal(38,0)").alias("received_tokens"))
    out = reached.select(F.col("graph").alias("campaign_id"), F.col("node").alias("wallet"),
                         F.col("hops").cast(IntegerType()).alias("hops"))
    dist = campaigns.dimension.select("campaign_id", "distributor")
    return out.join(dist, "campaign_id").filter(F.col("wallet") != F.col("distributor")) \
        .join(received, ["campaign_id", "wallet"], "left").select(
            "campaign_id", "wallet", "hops",
            F.coalesce("received_tokens", F.lit(0).cast("decimal(38,0)")).alias("received_tokens"))


def ordered_rank(df: DataFrame, group: str, score: str, tie: str,
                 partitions: int | None = None) -> DataFrame:
    """Rank rows per group by ``score`` descending, then ``tie`` ascending (1 = first).

    ``tie`` must be unique within a group.  Rows are range-partitioned on
    (group, score descending, tie) and sorted within each partition; since
    the sort key is unique, the sampled range bounds can split even a long
    run of equal scores.  The sorted rows are checkpointed, which fixes the
    bounds and row numbers once.  A row's rank is its position among its
    group's rows in its partition plus the number of its group's rows in
    earlier partitions; only one count per (group, partition) is summed, so
    no task holds a whole group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = (F.col(group), F.col(score).desc(), F.col(tie))
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_id", F.monotonically_increasing_id())
    ensure_checkpoint_dir(df.sparkSession)
    placed = placed.checkpoint(eager=True)
    spans = placed.groupBy(group, "_pid").agg(F.min("_id").alias("_first"),
                                              F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(group, "_pid", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return placed.join(offsets, [group, "_pid"]).withColumn(
        "rank", (F.col("_off") + F.col("_id") - F.col("_first") + 1).cast("bigint")) \
        .drop("_pid", "_id", "_first", "_off")


def wallet_flow_rank(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """PageRank of wallets in each campaign token's observation-period transfer graph."""
    rows = _token_edges(transfers, campaigns, "observe").filter(
        F.col("block_timestamp").between(F.col("observe_start"), F.col("observe_end"))
        & F.col("to_address").isNotNull() & (F.col("from_address") != F.col("to_address")))
    edges = rows.groupBy(F.col("campaign_id").alias("graph"), F.col("from_address").alias("src"),
                         F.col("to_address").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    scores = pagerank(edges)
    ranked = ordered_rank(scores, "graph", "score", "node")
    return ranked.select(F.col("graph").alias("campaign_id"), F.col("node").alias("wallet"),
                         "score", "rank")


def destination_hops_value(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and hop distance, where the token's value goes next.

    Wallets are placed at their hop distance from the distributor (as in
    ``hops_from_distributor``, over [claim_start, observe_end]).  For the
    wallets at each distance: how many there are, the tokens they received,
    and the tokens they sent on in the same period, split into sends to a
    wallet farther out (``sent_outward``), to a wallet at the same or a
    nearer distance, the distributor included (``sent_inward``), and to a
    NULL receiver (``sent_to_null``).  Self-transfers are not sends.  Amounts
    are raw base units.

    Transfers are summed per (campaign, sender, receiver) before the hop
    table is joined on each end, so a wallet with very many sends costs one
    row per receiver, combined map-side.
    """
    hops = hops_from_distributor(transfers, campaigns)
    rows = _token_edges(transfers, campaigns, "claim", "observe").filter(
        F.col("block_timestamp").between(F.col("claim_start"), F.col("observe_end"))
        & ~F.col("from_address").eqNullSafe(F.col("to_address")))
    pairs = rows.groupBy("campaign_id", F.col("from_address").alias("src"),
                         F.col("to_address").alias("dst")).agg(
        F.sum("raw_amount").cast("decimal(38,0)").alias("_amount"))
    src_hops = hops.select("campaign_id", F.col("wallet").alias("src"), F.col("hops").alias("_h"))
    dst_hops = hops.select("campaign_id", F.col("wallet").alias("dst"), F.col("hops").alias("_dh")) \
        .unionByName(campaigns.dimension.select(
            "campaign_id", F.col("distributor").alias("dst"), F.lit(0).cast(IntegerType()).alias("_dh")))
    flows = pairs.join(src_hops, ["campaign_id", "src"]) \
        .join(dst_hops, ["campaign_id", "dst"], "left")
    zero = F.lit(0).cast("decimal(38,0)")

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_amount"))), zero).cast("decimal(38,0)")

    sent = flows.groupBy("campaign_id", F.col("_h").alias("hops")).agg(
        part(F.lit(True)).alias("sent_tokens"),
        part(F.col("_dh") > F.col("_h")).alias("sent_outward"),
        part(F.col("_dh") <= F.col("_h")).alias("sent_inward"),
        part(F.col("dst").isNull()).alias("sent_to_null"),
    )
    placed = hops.groupBy("campaign_id", "hops").agg(
        F.count(F.lit(1)).alias("wallets"),
        F.sum("received_tokens").cast("decimal(38,0)").alias("received_tokens"))
    return placed.join(sent, ["campaign_id", "hops"], "left").select(
        "campaign_id", "hops", "wallets", "received_tokens",
        *[F.coalesce(c, zero).alias(c)
          for c in ("sent_tokens", "sent_outward", "sent_inward", "sent_to_null")])
