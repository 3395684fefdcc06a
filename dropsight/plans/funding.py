"""Who paid for the wallets that claimed: chains of first payments back to a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.operators.graph import label_communities
from dropsight.plans.cohort_reports import cohort
from dropsight.sources.storage import ensure_checkpoint_dir


def first_payments(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """(chain, address, payer, paid, named): each address's first payment in, and whether its payer is labelled."""
    paid = F.struct("block_timestamp", "tx_hash", "trace_index")
    first = payments.filter((F.col("raw_amount") > 0) & (F.col("from_address") != F.col("to_address"))) \
        .groupBy("chain", F.col("to_address").alias("address")) \
        .agg(F.min(F.struct(paid.alias("paid"), F.col("from_address").alias("payer"))).alias("one")) \
        .select("chain", "address", "one.payer", "one.paid")
    known = labels.select("chain", F.col("address").alias("payer"), F.lit(True).alias("named"))
    return first.join(known, ["chain", "payer"], "left").select(
        "chain", "address", "payer", "paid", F.coalesce("named", F.lit(False)).alias("named"))


def funding_roots(first: DataFrame) -> DataFrame:
    """(chain, address, root, depth): where the payments behind each address lead.

    From a payer the way goes on to the payer of its own first payment, if that
    came before the payment just followed and its payer has no label.  Times
    only fall along the way, so there are no circles.  Every address keeps a
    pointer up its way; each round doubles how far the pointers reach, so a
    chain of n payers takes about log n rounds.
    """
    ensure_checkpoint_dir(first.sparkSession)
    steps = first.filter("not named")
    onward = steps.select("chain", F.col("address").alias("payer"), F.col("paid").alias("own"))
    # ``at`` is the last address whose payment was followed; ``open`` says there is more behind it.
    reach = steps.join(onward, ["chain", "payer"], "left").select(
        "chain", "address", F.col("payer").alias("root"), F.lit(1).alias("depth"),
        F.coalesce(F.col("own") < F.col("paid"), F.lit(False)).alias("open")).checkpoint()
    while not reach.filter("open").isEmpty():
        behind = reach.select("chain", F.col("address").alias("root"), F.col("root").alias("far"),
                              F.col("depth").alias("more"), F.col("open").alias("still"))
        # Only open pointers move, so finished ways take no part in the join.
        moved = reach.filter("open").join(behind, ["chain", "root"]).select(
            "chain", "address", F.col("far").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("still").alias("open"))
        reach = reach.filter("not open").unionByName(moved).checkpoint()
    return reach.drop("open")


def sybil_funding_trees(transfers: DataFrame, payments: DataFrame, labels: DataFrame,
                        campaigns: CampaignSet) -> DataFrame:
    """Per recipient: who first paid it before its claim, and the wallet at the root of those payments."""
    members = cohort(transfers, campaigns).select("campaign_id", "wallet", "first_claim") \
        .join(campaigns.dimension.select("campaign_id", "chain"), "campaign_id")
    first = first_payments(payments, labels)
    funded = members.join(first.withColumnRenamed("address", "wallet"), ["chain", "wallet"], "left") \
        .withColumn("counts", F.coalesce(F.col("paid.block_timestamp") < F.col("first_claim"), F.lit(False)))
    roots = funding_roots(first).withColumnRenamed("address", "wallet")
    climbs = F.col("counts") & F.col("depth").isNotNull()
    found = funded.join(roots, ["chain", "wallet"], "left").select(
        "campaign_id", "wallet", F.when(F.col("counts"), F.col("payer")).alias("funder"),
        F.when(F.col("counts"), F.col("paid.block_timestamp")).alias("funded_at"),
        F.when(climbs, F.col("root")).otherwise(F.col("wallet")).alias("root"),
        F.when(climbs, F.col("depth")).otherwise(0).alias("depth")).checkpoint()
    sizes = found.groupBy("campaign_id", "root").agg(F.count("*").alias("group_size"))
    return found.join(sizes, ["campaign_id", "root"]).select(
        "campaign_id", "wallet", "funder", "funded_at", "root", "depth", "group_size")


def wallet_communities(transfers: DataFrame, payments: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per recipient: its community by who paid whom before the claims began.

    Connected groups would merge everyone who ever used the same exchange.
    Communities follow the weight of payments instead, so farms that share
    an exchange stay apart.
    """
    dim = campaigns.dimension.select("campaign_id", F.col("chain").alias("_chain"), "claim_start")
    paid = payments.filter(campaigns.chain_filter("chain") & (F.col("raw_amount") > 0)
                           & (F.col("from_address") != F.col("to_address"))) \
        .join(dim, (F.col("chain") == F.col("_chain")) & (F.col("block_timestamp") < F.col("claim_start")))
    links = paid.groupBy(F.col("campaign_id").alias("graph"),
                         F.least("from_address", "to_address").alias("src"),
                         F.greatest("from_address", "to_address").alias("dst")).agg(F.count("*").alias("weight"))
    labels = label_communities(links).withColumnRenamed("graph", "campaign_id")
    found = cohort(transfers, campaigns).select("campaign_id", "wallet") \
        .join(labels.withColumnRenamed("node", "wallet"), ["campaign_id", "wallet"], "left") \
        .select("campaign_id", "wallet", F.coalesce("label", "wallet").alias("community")).checkpoint()
    sizes = labels.groupBy("campaign_id", F.col("label").alias("community")).agg(F.count("*").alias("addresses"))
    members = found.groupBy("campaign_id", "community").agg(F.count("*").alias("recipients"))
    return found.join(members, ["campaign_id", "community"]).join(sizes, ["campaign_id", "community"], "left") \
        .select("campaign_id", "wallet", "community", F.coalesce("addresses", F.lit(1)).alias("addresses"),
                "recipients")
