"""Follow marked tokens through transfers, each limited by the balance before it.

A wallet's marked balance goes up with what it receives and down with what it
sends, but never below zero, so the balance at any time follows from running
sums and their running least value.  Both are taken per wallet and day first
and then carried over the wallet's days, so no task holds a busy wallet whole.

What a wallet passes on depends on what reached it.  Rounds therefore start
from the issued tokens alone and repeat until no transfer changes; each round
settles one more pair of hands, and amounts only ever grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.sources.schemas import AMOUNT
from dropsight.sources.storage import ensure_checkpoint_dir

WALLET = ["graph", "wallet"]
SLICE = [*WALLET, "day"]


def _moved(receipts: DataFrame, sends: DataFrame) -> DataFrame:
    """Sends that pass on marked tokens, with the amount they pass on."""
    came = receipts.select("graph", F.col("dst").alias("wallet"), "day", "at",
                           F.col("amount").alias("change"), F.lit(None).cast("string").alias("dst"),
                           F.lit(False).alias("rests"))
    went = sends.select("graph", F.col("src").alias("wallet"), "day", "at",
                        (-F.col("amount")).cast(AMOUNT).alias("change"), "dst", "rests")
    events = came.unionByName(went).repartition(*SLICE)
    in_day = Window.partitionBy(*SLICE).orderBy("at")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("run", F.sum("change").over(so_far).cast(AMOUNT)) \
        .withColumn("low", F.min("run").over(earlier))

    days_before = Window.partitionBy(*WALLET).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*SLICE).agg(F.sum("change").cast(AMOUNT).alias("total"),
                                      F.min("run").alias("day_low")) \
        .withColumn("opening", F.coalesce(F.sum("total").over(days_before), F.lit(0)).cast(AMOUNT)) \
        .withColumn("opening_low", F.min((F.col("opening") + F.col("day_low")).cast(AMOUNT))
                    .over(days_before)).drop("total", "day_low")

    floor = F.least(F.lit(0).cast(AMOUNT), "opening_low", (F.col("opening") + F.col("low")).cast(AMOUNT))
    balance = F.col("opening") + F.col("run") - F.col("change") - floor
    return events.filter("change < 0").join(days, SLICE).select(
        "graph", F.col("wallet").alias("src"), "dst", "rests", "day", "at",
        F.least((-F.col("change")).cast(AMOUNT), balance.cast(AMOUNT)).alias("amount")) \
        .filter("amount > 0")


def trace_tokens(transfers: DataFrame) -> DataFrame:
    """Where issued tokens rest after all transfers: (graph, holder, held), held above 0.

    ``transfers`` has graph, src, dst, ``at`` (a sortable time that no two
    transfers of a wallet share), ``day`` (the part of ``at`` by which a busy
    wallet is split), amount, ``issued`` (the transfer marks its tokens) and
    ``rests`` (tokens never move on from dst).  Any other transfer passes on
    marked tokens first, as far as its sender holds them.  The number of rounds
    is that of hands the tokens pass through.
    """
    ensure_checkpoint_dir(transfers.sparkSession)
    transfers = transfers.checkpoint()
    issued = transfers.filter("issued").select("graph", "dst", "rests", "day", "at", "amount")
    # Tokens sent to oneself stay where they are.
    sends = transfers.filter("not issued and amount > 0 and not src <=> dst").drop("issued")
    moved, state = None, None
    while True:
        receipts = issued if moved is None else issued.unionByName(moved.drop("src"))
        moved = _moved(receipts.filter("not rests"), sends).checkpoint()
        # Amounts only grow, so equal digests mean that nothing changed.
        found = moved.agg(F.count("*"), F.bit_xor(F.xxhash64("graph", "at", "amount"))).collect()[0]
        if found == state:
            break
        state = found
    entries = issued.unionByName(moved.drop("src")).select("graph", F.col("dst").alias("holder"), "amount") \
        .unionByName(moved.select("graph", F.col("src").alias("holder"),
                                  (-F.col("amount")).cast(AMOUNT).alias("amount")))
    return entries.groupBy("graph", "holder").agg(F.sum("amount").cast(AMOUNT).alias("held")) \
        .filter("held > 0")
