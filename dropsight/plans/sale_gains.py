"""What recipients gained by holding: tokens sent, matched to those received, oldest first.

All tokens a wallet receives lie on one line, in the order of receipt.  A send
takes the next stretch of that line, as far as the wallet has received by then.
With R received and S sent up to a transfer, the line is used up to
``S + min(0, least R - S so far)``: tokens sent without having been received
never count against later receipts.  Stretches of sends are then laid over
those of receipts.  Both steps work on one wallet and day (or pair of days) at
a time, so a busy wallet is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.operators.cohort import campaign_token_rows, direct_positions
from dropsight.sources.schemas import AMOUNT

WALLET = ["campaign_id", "wallet"]
DAY_SECONDS = 86_400


def _entries(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """One row per receipt and send of a recipient, with the amount in and out."""
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim", "observe") \
        .filter(F.col("block_timestamp").between(F.col("claim_start"), F.col("observe_end"))
                & (F.col("raw_amount") > 0) & ~F.col("from_address").eqNullSafe(F.col("to_address")))
    zero = F.lit(0).cast(AMOUNT)
    sides = F.array(
        F.struct(F.col("to_address").alias("wallet"), F.col("raw_amount").alias("came"), zero.alias("went")),
        F.struct(F.col("from_address").alias("wallet"), zero.alias("came"), F.col("raw_amount").alias("went")))
    recipients = direct_positions(transfers, campaigns, exclude_distributor=True).select(*WALLET).distinct()
    return rows.select("campaign_id", "tx_hash", "event_index", F.col("block_timestamp").alias("at"),
                       F.to_date("block_timestamp").alias("day"), F.inline(sides)) \
        .join(recipients, WALLET, "left_semi")


def _stretches(entries: DataFrame) -> DataFrame:
    """The stretch (``low``, ``high``] of received tokens that each receipt adds or each send uses."""
    order = Window.partitionBy(*WALLET, "day").orderBy("at", "tx_hash", "event_index")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # Named here, or the window would keep a partitioning by wallet alone.
    local = entries.repartition(*WALLET, "day") \
        .withColumn("received", F.sum("came").over(so_far).cast(AMOUNT)) \
        .withColumn("sent", F.sum("went").over(so_far).cast(AMOUNT)) \
        .withColumn("left", (F.col("received") - F.col("sent")).cast(AMOUNT)) \
        .withColumn("least", F.min("left").over(so_far)).withColumn("least_before", F.min("left").over(earlier))
    days = local.groupBy(*WALLET, "day").agg(
        F.sum("came").cast(AMOUNT).alias("day_came"), F.sum("went").cast(AMOUNT).alias("day_went"),
        F.min("left").alias("day_least"))
    past = Window.partitionBy(*WALLET).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(AMOUNT)
    days = days.withColumn("came_before", F.coalesce(F.sum("day_came").over(past), zero).cast(AMOUNT)) \
        .withColumn("went_before", F.coalesce(F.sum("day_went").over(past), zero).cast(AMOUNT)) \
        .withColumn("start", (F.col("came_before") - F.col("went_before")).cast(AMOUNT)) \
        .withColumn("unmet", F.least(zero, F.min((F.col("start") + F.col("day_least")).cast(AMOUNT)).over(past))) \
        .select(*WALLET, "day", "came_before", "went_before", "start", "unmet")

    def used(sent: Column, least: str) -> Column:
        # ``least`` skips a NULL, on the first transfer of a day.
        unmet = F.least("unmet", (F.col("start") + F.col(least)).cast(AMOUNT))
        return (F.col("went_before") + sent + unmet).cast(AMOUNT)

    is_receipt = F.col("came") > 0
    reached = (F.col("came_before") + F.col("received")).cast(AMOUNT)
    return local.join(days, [*WALLET, "day"]).select(
        *WALLET, "tx_hash", "event_index", "at", "day", is_receipt.alias("is_receipt"), "went",
        F.when(is_receipt, (reached - F.col("came")).cast(AMOUNT))
        .otherwise(used(F.col("sent") - F.col("went"), "least_before")).alias("low"),
        F.when(is_receipt, reached).otherwise(used(F.col("sent"), "least")).alias("high"))


def _matches(stretches: DataFrame) -> DataFrame:
    """Per send and the receipts it draws on: amount, time and day of receipt."""
    some = stretches.filter("high > low")
    receipts, sends = some.filter("is_receipt"), some.filter("not is_receipt")

    def days(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*WALLET, F.col("day").alias(name)).agg(
            F.min("low").alias(f"{name}_low"), F.max("high").alias(f"{name}_high"))

    # Days that share tokens: fewer than days of receipt plus days of sending.
    pairs = days(receipts, "received_on").join(days(sends, "sent_on"), WALLET) \
        .filter("received_on_low < sent_on_high and sent_on_low < received_on_high") \
        .select(*WALLET, "received_on", "sent_on", F.greatest("received_on_low", "sent_on_low").alias("begin"),
                F.least("received_on_high", "sent_on_high").alias("end"))

    def ends(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnRenamed("day", name).join(pairs, [*WALLET, name]) \
            .filter("low < end and high > begin").select(
                *WALLET, "received_on", "sent_on", "begin", F.least("high", "end").alias("place"),
                F.when(F.col("is_receipt"), F.col("at")).alias("received_at"),
                F.when(~F.col("is_receipt"), F.struct("tx_hash", "event_index", "at")).alias("send"))

    pair = Window.partitionBy(*WALLET, "received_on", "sent_on").orderBy(F.desc("place"))
    onwards = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Between two neighbouring ends, tokens belong to the receipt and the send that end next.
    return ends(receipts, "received_on").unionByName(ends(sends, "sent_on")) \
        .repartition(*WALLET, "received_on", "sent_on").select(
            *WALLET, "received_on",
            (F.col("place") - F.coalesce(F.lead("place").over(pair), "begin")).cast(AMOUNT).alias("amount"),
            F.last("received_at", ignorenulls=True).over(onwards).alias("received_at"),
            F.last("send", ignorenulls=True).over(onwards).alias("send")) \
        .filter("amount > 0").select("*", "send.*").drop("send")


def recipient_sale_gains(transfers: DataFrame, quotes: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per send of a recipient: how long the tokens were held, and their value on receipt and on sending.

    Tokens that the wallet never received stay unmatched.  Values take the
    mean quote of the day and are NULL where a day has none.
    """
    stretches = _stretches(_entries(transfers, campaigns)).checkpoint(eager=True)
    prices = quotes.groupBy("chain", "token", F.to_date("minute").alias("price_day")) \
        .agg(F.avg("price").alias("price")) \
        .join(campaigns.dimension.select("campaign_id", "chain", "token", "decimals"), ["chain", "token"]) \
        .select("campaign_id", "price_day", (F.col("price") / F.pow(F.lit(10.0), "decimals")).alias("unit_usd"))
    key = [*WALLET, "tx_hash", "event_index"]
    seconds = (F.unix_micros("at") - F.unix_micros("received_at")) / 1e6
    amount = F.col("amount").cast("double")
    matched = _matches(stretches).join(prices.withColumnRenamed("price_day", "received_on"),
                                       ["campaign_id", "received_on"], "left") \
        .groupBy(*key).agg(
            (F.sum(amount * seconds) / F.sum(amount) / DAY_SECONDS).alias("held_days"),
            F.when(F.count("unit_usd") == F.count(F.lit(1)), F.sum(amount * F.col("unit_usd")))
            .alias("usd_received"))
    sends = stretches.filter("not is_receipt").withColumn("raw_matched", (F.col("high") - F.col("low")).cast(AMOUNT))
    return sends.join(matched, key, "left") \
        .join(prices.withColumnRenamed("price_day", "day"), ["campaign_id", "day"], "left").select(
            "campaign_id", "wallet", "tx_hash", "event_index", F.col("at").alias("sent_at"),
            F.col("went").alias("raw_sent"), "raw_matched", "held_days", "usd_received",
            F.when(F.col("raw_matched") > 0, F.col("raw_matched").cast("double") * F.col("unit_usd"))
            .alias("usd_sent"))
