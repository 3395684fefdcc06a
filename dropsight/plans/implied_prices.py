"""Prices of tokens without a quote, from what they were swapped for."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.plans.ownership import signed_swaps
from dropsight.sources.schemas import AMOUNT
from dropsight.sources.storage import ensure_checkpoint_dir

TOKEN_DAY = ["chain", "day", "token"]


def implied_token_prices(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """USD price of one base unit per chain, token and day, from values or through swaps.

    Round 0 prices tokens by the provider's USD values.  Each later round
    prices those that were swapped for tokens priced before, until none is
    left that can be.  No price carries over to another day.
    """
    ensure_checkpoint_dir(transfers.sparkSession)
    swaps = signed_swaps(transfers, transactions)
    day = F.to_date("block_timestamp")
    sides = swaps.select("chain", day.alias("day"), F.inline(F.array(
        F.struct(F.col("sold_token").alias("token"), F.col("raw_sold").alias("own"),
                 F.col("bought_token").alias("other"), F.col("raw_bought").alias("paid")),
        F.struct(F.col("bought_token").alias("token"), F.col("raw_bought").alias("own"),
                 F.col("sold_token").alias("other"), F.col("raw_sold").alias("paid")))))
    # Swaps of the same two tokens on a day share both prices, so their sums are enough.
    sides = sides.groupBy(*TOKEN_DAY, "other").agg(
        F.sum("own").cast(AMOUNT).alias("own"), F.sum("paid").cast(AMOUNT).alias("paid"),
        F.count("*").alias("trades")).checkpoint()
    newest = transfers.filter((F.col("amount_usd") > 0) & (F.col("raw_amount") > 0)) \
        .groupBy("chain", day.alias("day"), F.col("contract_address").alias("token")).agg(
            (F.sum("amount_usd").cast("double") / F.sum("raw_amount").cast("double")).alias("usd_per_unit"),
            F.count("*").alias("trades")) \
        .select(*TOKEN_DAY, "usd_per_unit", F.lit(0).alias("round"), "trades").checkpoint()
    priced = newest
    for number in count(1):
        # A token met by an earlier round would have its price already, so the newest prices are enough.
        quotes = newest.select("chain", "day", F.col("token").alias("other"), "usd_per_unit")
        newest = sides.join(priced, TOKEN_DAY, "left_anti").join(quotes, ["chain", "day", "other"]) \
            .groupBy(*TOKEN_DAY).agg(
                (F.sum(F.col("paid").cast("double") * F.col("usd_per_unit"))
                 / F.sum("own").cast("double")).alias("usd_per_unit"),
                F.sum("trades").alias("trades")) \
            .select(*TOKEN_DAY, "usd_per_unit", F.lit(number).alias("round"), "trades").checkpoint()
        if newest.isEmpty():
            return priced.select("chain", "token", "day", "usd_per_unit", "round", "trades")
        priced = priced.unionByName(newest)
