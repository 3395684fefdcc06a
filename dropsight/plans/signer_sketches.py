"""Stored daily summaries of who used each chain, for estimates over any period.

A summary is a theta sketch: at most 2^15 hashed addresses, exact up to that
number and within about 0.6% (one standard deviation) beyond it.  Sketches of
days, chains and campaigns can be united and intersected, so distinct users of
any period and overlaps come from the summaries alone.

New rows are summarised and appended.  Uniting a sketch with itself changes
nothing, so repeated and reloaded rows, or a batch added twice after a lost
job, do no harm and no old row is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.plans.curated import claim_transfers
from dropsight.sources import clean

# Base-2 logarithm of the number of addresses a sketch keeps.
SIZE = 15


def add_to_sketches(folder: str, raw_transfers: DataFrame, raw_transactions: DataFrame,
                    campaigns: CampaignSet) -> None:
    """Summarise newly loaded raw rows and append them to the sketches in ``folder``."""
    signers = clean.normalize_transactions(raw_transactions) \
        .groupBy("chain", F.to_date("block_timestamp").alias("day")) \
        .agg(F.theta_sketch_agg("from_address", SIZE).alias("sketch"))
    claims = claim_transfers(clean.normalize_transfers(raw_transfers), campaigns) \
        .filter(F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end"))
                & F.col("to_address").isNotNull())
    recipients = claims.groupBy("campaign_id").agg(F.theta_sketch_agg("to_address", SIZE).alias("sketch"))
    # One small row per chain and day, and per campaign.
    signers.coalesce(1).write.mode("append").parquet(f"{folder}/signers")
    recipients.coalesce(1).write.mode("append").parquet(f"{folder}/recipients")


def signer_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """The signers of each chain and day as one sketch."""
    return spark.read.parquet(f"{folder}/signers").groupBy("chain", "day") \
        .agg(F.theta_union_agg("sketch", SIZE).alias("sketch"))


def recipient_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """The claim recipients of each campaign as one sketch."""
    return spark.read.parquet(f"{folder}/recipients").groupBy("campaign_id") \
        .agg(F.theta_union_agg("sketch", SIZE).alias("sketch"))


def signers_between(spark: SparkSession, folder: str, periods: DataFrame) -> DataFrame:
    """One sketch per row of ``periods`` (chain, first_day, last_day and any other columns)."""
    days = signer_sketches(spark, folder)
    return F.broadcast(periods).join(days, "chain").filter(F.col("day").between(F.col("first_day"), F.col("last_day"))) \
        .groupBy(*periods.columns).agg(F.theta_union_agg("sketch", SIZE).alias("sketch"))


def _size(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch)


def compare_groups(spark: SparkSession, folder: str, campaigns: CampaignSet) -> DataFrame:
    """Signers before and after each campaign, and recipients of each pair of campaigns.

    Per comparison: estimated sizes of both groups, of either and of both.
    """
    frame = campaigns.frame
    periods = frame.select("campaign_id", "chain", F.inline(F.array(
        F.struct(F.lit("a").alias("side"), F.col("gas_start").alias("first_day"),
                 F.date_sub(F.to_date("claim_start"), 1).alias("last_day")),
        F.struct(F.lit("b").alias("side"), F.date_add(F.to_date("claim_end"), 1).alias("first_day"),
                 F.col("gas_end").alias("last_day")))))
    signers = signers_between(spark, folder, periods)
    recipients = recipient_sketches(spark, folder)

    def side(rows: DataFrame, name: str, key: str) -> DataFrame:
        return rows.select(F.col("campaign_id").alias(key), F.col("sketch").alias(name))

    users = frame.select("campaign_id", F.lit("after").alias("compared_with")) \
        .join(side(signers.filter("side = 'a'"), "a", "campaign_id"), "campaign_id", "left") \
        .join(side(signers.filter("side = 'b'"), "b", "campaign_id"), "campaign_id", "left")
    # Campaigns are few (checked when they are loaded); the result has a row per pair.
    others = F.broadcast(frame.select(F.col("campaign_id").alias("compared_with")))
    pairs = frame.select("campaign_id").join(others, F.col("campaign_id") < F.col("compared_with")) \
        .join(side(recipients, "a", "campaign_id"), "campaign_id", "left") \
        .join(side(recipients, "b", "compared_with"), "compared_with", "left")
    a, b, none = F.col("a"), F.col("b"), F.lit(0)
    return users.unionByName(pairs).select(
        "campaign_id", "compared_with", F.coalesce(_size(a), none).alias("count_a"),
        F.coalesce(_size(b), none).alias("count_b"),
        F.coalesce(_size(F.theta_union(a, b, SIZE)), _size(a), _size(b), none).alias("count_either"),
        F.coalesce(_size(F.theta_intersection(a, b)), none).alias("count_both"))
