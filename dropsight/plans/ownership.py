"""Who ends up with airdropped tokens, and how ownership spreads over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.addresses import ZERO_ADDRESS
from dropsight.functions.numbers import pct
from dropsight.operators.cohort import campaign_token_rows, direct_positions
from dropsight.operators.tracing import trace_tokens
from dropsight.sources.schemas import AMOUNT

TOP = 10
# Periods of up to 2^16 days.
LEVELS = 16


def trace_claimed_tokens(transfers: DataFrame, labels: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign: who holds the claimed tokens at the end of observation, and what kind of holder."""
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim", "observe") \
        .filter(F.col("block_timestamp").between(F.col("claim_start"), F.col("observe_end")))
    known = labels.select(F.col("chain").alias("_chain"), "address", "category")
    own = F.col("to_address") == F.col("distributor")
    fixed = own | F.col("to_address").isNull() | (F.col("to_address") == ZERO_ADDRESS)
    issued = (F.col("from_address") == F.col("distributor")) & (F.col("block_timestamp") <= F.col("claim_end"))
    joined = rows.join(known, (F.col("chain") == F.col("_chain")) & (F.col("to_address") == F.col("address")),
                       "left").drop("_chain")
    held = trace_tokens(joined.select(
        F.col("campaign_id").alias("graph"), F.col("from_address").alias("src"),
        F.col("to_address").alias("dst"), F.struct("block_timestamp", "tx_hash", "event_index").alias("at"),
        F.to_date("block_timestamp").alias("day"), F.col("raw_amount").alias("amount"),
        issued.alias("issued"), (F.coalesce(fixed, F.lit(True)) | F.col("category").isNotNull()).alias("rests")))
    dim = campaigns.dimension.select("campaign_id", "chain", "distributor")
    return held.withColumnRenamed("graph", "campaign_id").join(dim, "campaign_id") \
        .join(known, (F.col("chain") == F.col("_chain")) & (F.col("holder") == F.col("address")), "left") \
        .select("campaign_id", "holder",
                F.when(F.col("holder") == F.col("distributor"), "distributor")
                .when(F.col("holder") == ZERO_ADDRESS, "burn").when(F.col("holder").isNull(), "unknown")
                .otherwise(F.coalesce("category", F.lit("wallet"))).alias("category"),
                F.col("held").alias("raw_held"))


def _balances(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign, wallet and day with a change: the balance before and after it.

    Goes back to the start of the data.  Days are summed before they are put
    in order, so a busy wallet has one row a day.
    """
    dim = campaigns.dimension.select(
        "campaign_id", F.col("chain").alias("_chain"), "token", "distributor",
        F.to_date("claim_start").alias("first_day"), F.to_date("observe_end").alias("last_day"))
    rows = transfers.filter(campaigns.chain_filter("chain")).join(
        dim, (F.col("chain") == F.col("_chain")) & (F.col("contract_address") == F.col("token"))
        & (F.to_date("block_timestamp") <= F.col("last_day")))
    entry = F.explode(F.array(
        F.struct(F.col("to_address").alias("wallet"), F.col("raw_amount").alias("change")),
        F.struct(F.col("from_address").alias("wallet"), (-F.col("raw_amount")).cast(AMOUNT).alias("change"))))
    daily = rows.select("campaign_id", "distributor", "first_day", "last_day",
                        F.to_date("block_timestamp").alias("day"), entry.alias("entry")) \
        .select("*", "entry.*").drop("entry") \
        .filter((F.col("wallet") != F.col("distributor")) & (F.col("wallet") != ZERO_ADDRESS)) \
        .groupBy("campaign_id", "wallet", "day", "first_day", "last_day") \
        .agg(F.sum("change").cast(AMOUNT).alias("change")).filter("change <> 0")
    wallet = Window.partitionBy("campaign_id", "wallet").orderBy("day")
    after = F.sum("change").over(wallet.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zero = F.lit(0).cast(AMOUNT)
    return daily.withColumn("sum", after.cast(AMOUNT)).select(
        "campaign_id", "wallet", "day", "first_day", "last_day",
        F.greatest(zero, (F.col("sum") - F.col("change")).cast(AMOUNT)).alias("before"),
        F.greatest(zero, "sum").alias("held"),
        F.coalesce(F.lead("day").over(wallet), F.date_add("last_day", 1)).alias("until"))


def _top_held(balances: DataFrame) -> DataFrame:
    """Per campaign and day: the largest balances summed.

    A balance holds for a span of days.  Each span is cut into a few blocks of
    1, 2, 4, 8... days at fixed places; only the largest balances of a block
    can be among the largest of one of its days.  So no balance is repeated
    for each of its days.
    """
    begin = F.greatest(F.datediff("day", "first_day"), F.lit(0))
    end = F.datediff("until", "first_day")
    spans = balances.filter("held > 0").select("campaign_id", "held", begin.alias("begin"), end.alias("end")) \
        .filter("begin < end").select("campaign_id", "held", "begin", "end",
                                      F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    size = F.expr("shiftleft(1, level)")
    spans = spans.withColumn("first", F.ceil(F.col("begin") / size)).withColumn("next", F.floor(F.col("end") / size)) \
        .filter("first < next")
    blocks = spans.select("campaign_id", "held", "level", F.explode(F.array_compact(F.array(
        F.when(F.col("first") % 2 == 1, F.col("first")),
        F.when(F.col("next") % 2 == 1, F.col("next") - 1)))).alias("block"))

    def largest(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("held"))
        return rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TOP).drop("place")

    days = balances.select("campaign_id", "first_day", "last_day").distinct().select(
        "campaign_id", F.posexplode(F.sequence("first_day", "last_day")).alias("number", "day"))
    covering = days.select("campaign_id", "day", "number",
                           F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")) \
        .withColumn("block", F.floor(F.col("number") / size))
    return largest(covering.join(largest(blocks, "campaign_id", "level", "block"),
                                 ["campaign_id", "level", "block"]), "campaign_id", "day") \
        .groupBy("campaign_id", "day").agg(F.sum("held").cast(AMOUNT).alias("top_held"))


def token_holder_history(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and day: token holders, those that joined or left, and the top ten's share."""
    balances = _balances(transfers, campaigns)
    joined, left = ((F.col("before") == 0) & (F.col("held") > 0), (F.col("before") > 0) & (F.col("held") == 0))
    changes = balances.groupBy("campaign_id", "day").agg(
        F.count_if(joined).alias("new_holders"), F.count_if(left).alias("lost_holders"),
        F.sum((F.col("held") - F.col("before")).cast(AMOUNT)).cast(AMOUNT).alias("gained"))
    calendar = campaigns.frame.select("campaign_id", F.to_date("claim_start").alias("first_day"), F.explode(
        F.sequence(F.to_date("claim_start"), F.to_date("observe_end"))).alias("day"))
    # Days before the claims count towards the running totals only.
    every = calendar.drop("first_day").unionByName(changes.select("campaign_id", "day")).distinct() \
        .join(changes, ["campaign_id", "day"], "left") \
        .fillna(0, ["new_holders", "lost_holders"])
    so_far = Window.partitionBy("campaign_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = every.withColumn("holders", F.sum(F.col("new_holders") - F.col("lost_holders")).over(so_far)) \
        .withColumn("raw_held", F.coalesce(F.sum("gained").over(so_far), F.lit(0)).cast(AMOUNT))
    return calendar.join(totals, ["campaign_id", "day"]).join(_top_held(balances), ["campaign_id", "day"], "left") \
        .select("campaign_id", "day", "holders", "new_holders", "lost_holders", "raw_held",
                pct(F.col("top_held"), F.col("raw_held")).alias("top10_pct"))


def signed_swaps(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions in which the signer gave one token for one other."""
    signed = transactions.select("chain", "tx_hash", F.col("from_address").alias("trader"),
                                 F.col("block_timestamp").alias("signed_at"))
    zero = F.lit(0).cast(AMOUNT)
    came = F.when(F.col("to_address") == F.col("trader"), F.col("raw_amount")).otherwise(zero)
    went = F.when(F.col("from_address") == F.col("trader"), F.col("raw_amount")).otherwise(zero)
    nets = transfers.select("chain", "tx_hash", "contract_address", "from_address", "to_address", "raw_amount") \
        .join(signed, ["chain", "tx_hash"]) \
        .groupBy("chain", "tx_hash", "signed_at", "trader", "contract_address") \
        .agg(F.sum((came - went).cast(AMOUNT)).cast(AMOUNT).alias("net"))
    return nets.groupBy("chain", "tx_hash", "signed_at", "trader").agg(
        F.count_if(F.col("net") < 0).alias("n_sold"), F.count_if(F.col("net") > 0).alias("n_bought"),
        F.min_by("contract_address", "net").alias("sold_token"), F.min("net").alias("sold"),
        F.max_by("contract_address", "net").alias("bought_token"), F.max("net").alias("raw_bought")) \
        .filter("n_sold = 1 and n_bought = 1").select(
            "chain", "tx_hash", F.col("signed_at").alias("block_timestamp"), "trader", "sold_token",
            (-F.col("sold")).cast(AMOUNT).alias("raw_sold"), "bought_token", "raw_bought")


def token_swaps(transfers: DataFrame, transactions: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Transactions in which the signer gave one token for one other, and whether it sold a claim."""
    claimed = direct_positions(transfers, campaigns).join(
        campaigns.dimension.select("campaign_id", "chain", F.col("token").alias("sold_token")), "campaign_id") \
        .select("chain", "sold_token", F.col("wallet").alias("trader"), F.lit(True).alias("claimed")).distinct()
    swaps = signed_swaps(transfers, transactions)
    return swaps.join(claimed, ["chain", "sold_token", "trader"], "left").select(
        *swaps.columns, F.coalesce("claimed", F.lit(False)).alias("sells_claim"))
