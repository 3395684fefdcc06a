"""Whether an airdrop changed how its chain is used, and whether recipients stayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import pct, to_units
from dropsight.operators.cohort import direct_positions

WEEK_MICROS = 7 * 86_400_000_000
METRICS = ("transactions", "signers", "fees")


def _phase_days(campaigns: CampaignSet) -> DataFrame:
    """Every date before, in and after each campaign's claim period: (campaign_id, chain, phase, day)."""
    claim_day, last_day = F.to_date("claim_start"), F.to_date("claim_end")
    phase = F.when((F.col("day") < claim_day) & (F.col("day") >= F.col("gas_start")), "before") \
        .when(F.col("day").between(claim_day, last_day), "claim") \
        .when((F.col("day") > last_day) & (F.col("day") <= F.col("gas_end")), "after")
    return campaigns.frame.withColumn("day", F.explode(F.sequence(
        F.least("gas_start", claim_day), F.greatest("gas_end", last_day)))) \
        .select("campaign_id", "chain", phase.alias("phase"), "day").where("phase is not null")


def airdrop_impact(transactions: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign, metric and phase: daily means against the weeks before, and other chains'.

    Transactions are reduced to one row per chain and day first; all later
    steps work on that small table.  The other chains are all chains less the
    campaign's own, on dates when none of them had a claim period.  A mean is
    NULL without days, a change NULL when a mean is NULL or zero.
    """
    daily = transactions.where(campaigns.time_filter("block_timestamp", "gas", "claim")) \
        .groupBy("chain", F.to_date("block_timestamp").alias("day")).agg(
            F.count("*").cast("double").alias("transactions"),
            F.count_distinct("from_address").cast("double").alias("signers"),
            F.coalesce(to_units(F.sum(F.col("gas_used").cast("decimal(20,0)")
                                      * F.col("effective_gas_price")), 18), F.lit(0.0)).alias("fees"))
    days = _phase_days(campaigns)
    claiming = days.where("phase = 'claim'").select("chain", "day").distinct()
    busy = claiming.groupBy("day").agg(F.collect_set("chain").alias("claiming"))
    # One small map per date: what each chain did that day.
    by_day = daily.groupBy("day").agg(F.collect_list(F.struct("chain", *METRICS)).alias("chains"))
    seen = days.join(by_day, "day", "left").join(busy, "day", "left")
    quiet = F.size(F.array_remove(F.coalesce("claiming", F.array().cast("array<string>")),
                                  F.col("chain"))) == 0

    def total(metric: str, own: bool):
        chosen = F.filter("chains", lambda c: (c["chain"] == F.col("chain")) == F.lit(own))
        return F.coalesce(F.aggregate(chosen, F.lit(0.0), lambda s, c: s + c[metric]), F.lit(0.0))

    means = seen.groupBy("campaign_id", "phase").agg(
        *[F.avg(total(m, True)).alias(m) for m in METRICS],
        *[F.avg(F.when(quiet, total(m, False))).alias(f"other_{m}") for m in METRICS])
    means = means.select("campaign_id", "phase", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("mean"), F.col(f"other_{m}").alias("other"))
        for m in METRICS])))
    before = means.where("phase = 'before'").select(
        "campaign_id", "metric", F.col("mean").alias("before_mean"), F.col("other").alias("_before"))
    rows = campaigns.frame.select(
        "campaign_id", F.explode(F.array(*map(F.lit, METRICS))).alias("metric")) \
        .withColumn("phase", F.explode(F.array(F.lit("claim"), F.lit("after"))))

    def change(now: str, then: str):
        return (F.try_divide(F.col(now), F.col(then)) - 1) * 100

    return rows.join(before, ["campaign_id", "metric"], "left") \
        .join(means, ["campaign_id", "metric", "phase"], "left").select(
            "campaign_id", "metric", "phase", "before_mean", F.col("mean").alias("phase_mean"),
            change("mean", "before_mean").alias("change_pct"),
            change("other", "_before").alias("other_change_pct")) \
        .withColumn("effect_pct", F.col("change_pct") - F.col("other_change_pct"))


def recipient_activity_weeks(transfers: DataFrame, transactions: DataFrame,
                             campaigns: CampaignSet) -> DataFrame:
    """Per campaign, newcomers or earlier users, and week after claiming: who still signs transactions.

    A week counts for a recipient once it has ended before the chain's latest
    transaction.  Signing times are made distinct per wallet before they meet
    the recipients, so a relayer's many transactions shrink first.
    """
    on_chain = transactions.where(campaigns.chain_filter("chain"))
    latest = on_chain.groupBy("chain").agg(F.max("block_timestamp").alias("latest"))
    elapsed = F.unix_micros("latest") - F.unix_micros("first_claim")
    members = direct_positions(transfers, campaigns, keep_null_receiver=False) \
        .join(campaigns.frame.select("campaign_id", "chain"), "campaign_id") \
        .join(latest, "chain").select("campaign_id", "chain", "wallet", "first_claim",
                                      F.floor(elapsed / WEEK_MICROS).cast("int").alias("ended"))
    signed = on_chain.select("chain", F.col("from_address").alias("wallet"), "block_timestamp").distinct()
    since = F.unix_micros("block_timestamp") - F.unix_micros("first_claim")
    week = F.when(since < 0, -1).otherwise(F.floor(since / WEEK_MICROS)).cast("int")
    # At most one entry a week is left for each recipient.
    weeks = members.join(signed, ["chain", "wallet"], "left") \
        .groupBy("campaign_id", "wallet", "ended").agg(F.collect_set(week).alias("weeks")) \
        .withColumn("is_new", ~F.array_contains("weeks", -1)).where("ended > 0")
    counts = weeks.select(
        "campaign_id", "is_new", "weeks", F.explode(F.sequence(F.lit(0), F.col("ended") - 1)).alias("week")) \
        .groupBy("campaign_id", "is_new", "week").agg(
            F.count("*").alias("observed"),
            F.count_if(F.array_contains("weeks", F.col("week"))).alias("active"))
    return counts.withColumn("pct_active", pct("active", "observed"))
