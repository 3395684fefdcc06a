"""Airdrops found from transfers alone, and campaign rows to report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.operators.sequence import with_previous
from dropsight.sources.clean import hex_text
from dropsight.sources.schemas import CAMPAIGNS

SENDER = ["chain", "token", "distributor"]
TRANSFER = ["blockchain", "tx_hash", "evt_index", "block_time", "contract_address", "from", "to"]


def find_airdrops(ledger: DataFrame, campaigns: DataFrame, min_recipients: int = 100,
                  quiet_days: int = 7) -> DataFrame:
    """Waves of transfers from one sender that reach many wallets soon after they start.

    ``ledger`` is the raw multichain table, ``campaigns`` the parsed campaign
    rows.  A wave of one sender and token ends when ``quiet_days`` pass without
    a transfer.  It is an airdrop if it reaches ``min_recipients`` wallets, at
    least half of them within ``quiet_days`` of its start.
    """
    rows = ledger.dropDuplicates(TRANSFER).filter(F.col("from") != F.col("to")).select(
        F.col("blockchain").alias("chain"), F.col("contract_address").alias("token"),
        F.col("from").alias("distributor"), F.col("to").alias("wallet"), F.col("block_time").alias("at"))
    # Most senders have too few transfers to be distributors and go before anything is put in order.
    busy = rows.groupBy(*SENDER).count().filter(F.col("count") >= min_recipients).select(*SENDER)
    sent = rows.join(busy, SENDER, "left_semi")
    quiet = F.expr(f"INTERVAL {quiet_days} DAYS")
    starts = with_previous(sent.select(*SENDER, "at").distinct(), SENDER, "at", []) \
        .filter(F.col("prev_at").isNull() | (F.col("at") > F.col("prev_at") + quiet))
    # Starts of one sender lie at least ``quiet_days`` apart, so they are few.
    waves = starts.select(*SENDER, F.col("at").alias("started_at"),
                          F.lead("at").over(Window.partitionBy(*SENDER).orderBy("at")).alias("until"))
    receipts = sent.join(waves, SENDER).filter(
        (F.col("at") >= F.col("started_at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))) \
        .groupBy(*SENDER, "started_at", "wallet").agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("claims"))
    wave = [*SENDER, "started_at"]
    early = F.count_if(F.col("first_at") < F.col("started_at") + quiet)
    found = receipts.groupBy(*wave).agg(F.count(F.lit(1)).alias("recipients"), early.alias("early")) \
        .filter((F.col("recipients") >= min_recipients) & (2 * F.col("early") >= F.col("recipients")))
    reached = receipts.join(found.select(*wave), wave, "left_semi")
    known_since = rows.groupBy("chain", "token", "wallet").agg(F.min("at").alias("known_since"))
    airdrops = reached.join(known_since, ["chain", "token", "wallet"]).groupBy(*wave).agg(
        F.max("last_at").alias("ended_at"), F.count(F.lit(1)).alias("recipients"),
        F.sum("claims").alias("claims"),
        F.count_if(F.col("known_since") == F.col("first_at")).alias("new_holders")) \
        .withColumn("token", hex_text("token")).withColumn("distributor", hex_text("distributor"))
    listed = campaigns.groupBy(*SENDER).agg(F.min("campaign_id").alias("campaign_id"))
    return airdrops.join(F.broadcast(listed), SENDER, "left").select(
        *SENDER, "started_at", "ended_at", "recipients", "claims", "new_holders", "campaign_id")


def as_campaigns(airdrops: DataFrame, feed: DataFrame, observe_days: int = 90, gas_days: int = 14) -> DataFrame:
    """Found airdrops as rows of the campaign table, ready for the campaign reports.

    Recipients are observed for ``observe_days`` after the last claim; gas is
    reported from ``gas_days`` before the claims to ``gas_days`` after them.
    Decimals come from the price feed (as :func:`dropsight.sources.clean.clean_feed`
    gives it), 18 where it lacks the token.
    """
    decimals = feed.groupBy("chain", "token").agg(F.max("decimals").alias("decimals"))
    # Periods have whole seconds, so the last one is rounded up.
    start = F.date_trunc("second", "started_at")
    end = F.date_trunc("second", F.col("ended_at") + F.expr("INTERVAL 999999 MICROSECONDS"))
    watched = end + F.expr(f"INTERVAL {observe_days} DAYS")

    def text(at, pattern: str = "yyyy-MM-dd"):
        return F.date_format(at, pattern)

    second = "yyyy-MM-dd HH:mm:ss"
    values = {
        "campaign_id": F.concat_ws("-", "chain", "token", "distributor", text(start, "yyyyMMdd'T'HHmmss")),
        "chain": F.col("chain"), "token_address": F.col("token"), "distributor_address": F.col("distributor"),
        "decimals": F.coalesce("decimals", F.lit(18)),
        "claim_start": text(start, second), "claim_end": text(end, second),
        "observe_start": text(start, second), "observe_end": text(watched, second),
        "activity_start": text(start), "activity_end": text(end),
        "price_start": text(start), "price_end": text(watched),
        "feed_start": text(start), "feed_end": text(watched),
        "gas_start": text(F.date_sub(start, gas_days)), "gas_end": text(F.date_add(end, gas_days)),
        "sold_at": F.lit(1.0), "kept_at": F.lit(0.5),
    }
    return airdrops.join(decimals, ["chain", "token"], "left").select(
        *[values[f.name].cast(f.dataType).alias(f.name) for f in CAMPAIGNS])
