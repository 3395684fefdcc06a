"""Tokens that come back to their sender through other wallets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsight.functions.addresses import ZERO_ADDRESS
from dropsight.sources.storage import ensure_checkpoint_dir

GRAPH = ["chain", "token"]
MOVE = [*GRAPH, "src", "dst"]


def _routes(pairs: DataFrame, transfers: int) -> DataFrame:
    """(chain, token, home, via): ways of ``transfers`` (3 or more) moves from home back to it.

    ``pairs`` holds each (src, dst) once.  The wallet before the last move is
    looked for from the end with fewer partners: among those the tip of the way
    sent to, or among those who sent to home.  So a wallet with very many
    partners is never combined with all of them for each way that passes it.
    """
    onward = pairs.select(*GRAPH, F.col("src").alias("tip"), F.col("dst").alias("next"))
    back = pairs.select(*GRAPH, F.col("dst").alias("home"), F.col("src").alias("next"))
    ways = pairs.select(*GRAPH, F.col("src").alias("home"), F.array("dst").alias("via"),
                        F.col("dst").alias("tip"))
    for _ in range(transfers - 3):
        # A way that is home early has ended there.
        ways = ways.join(onward, [*GRAPH, "tip"]).filter(F.col("next") != F.col("home")).select(
            *GRAPH, "home", F.concat("via", F.array("next")).alias("via"), F.col("next").alias("tip"))
    ways = ways.join(onward.groupBy(*GRAPH, "tip").agg(F.count("*").alias("ahead")), [*GRAPH, "tip"]) \
        .join(back.groupBy(*GRAPH, "home").agg(F.count("*").alias("behind")), [*GRAPH, "home"])
    forward = ways.filter("ahead <= behind").join(onward, [*GRAPH, "tip"]) \
        .join(back, [*GRAPH, "home", "next"], "left_semi")
    backward = ways.filter("ahead > behind").join(back, [*GRAPH, "home"]) \
        .join(onward, [*GRAPH, "tip", "next"], "left_semi")
    return forward.unionByName(backward).select(
        *GRAPH, "home", F.concat("via", F.array("next")).alias("via"))


def _next_moves(waiting: DataFrame, moves: DataFrame, seconds: int) -> DataFrame:
    """``waiting`` (MOVE, after, trip) with ``move``, the first such move later than ``after``.

    Moves more than ``seconds`` later may be left out.  Time is cut into
    slices of that length and each move also stands in the slice before its
    own, so two busy wallets are spread over tasks.
    """
    def part(at: Column) -> Column:
        return F.floor(F.unix_seconds(at) / seconds)

    asked = waiting.select(*MOVE, part(F.col("after")).alias("slice"), F.col("after").alias("at"), "trip",
                           F.lit(None).cast("struct<at: timestamp, amount: decimal(38,0)>").alias("move"))
    given = moves.select(*MOVE, F.explode(F.array(part(F.col("at")), part(F.col("at")) - 1)).alias("slice"),
                         "at", F.lit(None).cast(waiting.schema["trip"].dataType).alias("trip"),
                         F.struct("at", "amount").alias("move"))
    # Backwards in time, a question comes before the moves of its own time.
    order = Window.partitionBy(*MOVE, "slice").orderBy(F.desc("at"), F.col("move").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return asked.unionByName(given).withColumn("found", F.last("move", ignorenulls=True).over(order)) \
        .filter(F.col("trip").isNotNull() & F.col("found").isNotNull()) \
        .select(*GRAPH, "src", "dst", "trip", F.col("found").alias("move"))


def token_round_trips(transfers: DataFrame, labels: DataFrame, max_transfers: int = 3,
                      hours: int = 24) -> DataFrame:
    """Transfers whose token is back at the sender within ``hours``, after two to ``max_transfers`` moves.

    Each move is made by the receiver of the one before, at a later time;
    amounts may differ.  Labelled addresses take no part, as exchanges mix
    many owners' tokens.  Per starting transfer: the earliest return, the
    fewest moves that reach it, and the largest last amount among those.

    Ways back are first found among pairs of wallets, whatever the times.
    Then each way is followed in time, always by the earliest next move.
    """
    ensure_checkpoint_dir(transfers.sparkSession)
    seconds = hours * 3600
    known = labels.select("chain", "address").distinct()
    rows = transfers.select("chain", "tx_hash", "event_index", F.col("contract_address").alias("token"),
                            F.col("from_address").alias("src"), F.col("to_address").alias("dst"),
                            F.col("block_timestamp").alias("at"), "raw_amount") \
        .filter((F.col("raw_amount") > 0) & (F.col("src") != F.col("dst"))
                & (F.col("src") != ZERO_ADDRESS) & (F.col("dst") != ZERO_ADDRESS))
    for end in ("src", "dst"):
        rows = rows.join(known.withColumnRenamed("address", end), ["chain", end], "left_anti")
    # Only wallets that both send and receive a token can be on a way back.
    senders = rows.select(*GRAPH, F.col("src").alias("dst")).distinct()
    receivers = rows.select(*GRAPH, F.col("dst").alias("src")).distinct()
    rows = rows.join(senders, [*GRAPH, "dst"], "left_semi").join(receivers, [*GRAPH, "src"], "left_semi") \
        .checkpoint()
    moves = rows.groupBy(*MOVE, "at").agg(F.max("raw_amount").alias("amount")).checkpoint()
    pairs = moves.select(*MOVE).distinct().checkpoint()

    back = None
    for length in range(2, max_transfers + 1):
        # All transfers of one pair at one time have the same ways back.
        start = F.struct(F.col("src").alias("home"), F.col("dst").alias("first"), F.col("at").alias("sent_at"))
        if length == 2:
            trips = moves.select(*GRAPH, start.alias("start"), F.array("dst").alias("via"), "at")
        else:
            routes = _routes(pairs, length).withColumn("dst", F.col("via")[0]).withColumnRenamed("home", "src")
            trips = moves.join(routes, MOVE).select(*GRAPH, start.alias("start"), "via", "at")
        for step in range(1, length):
            to = F.col("via")[step] if step < length - 1 else F.col("start.home")
            found = _next_moves(
                trips.select(*GRAPH, F.col("via")[step - 1].alias("src"), to.alias("dst"),
                             F.col("at").alias("after"), F.struct("start", "via").alias("trip")),
                moves, seconds)
            trips = found.select(*GRAPH, "trip.start", "trip.via", "move.at", "move.amount") \
                .filter(F.unix_micros("at") - F.unix_micros("start.sent_at") <= seconds * 1_000_000)
        ends = trips.select(*GRAPH, "start", F.struct(
            F.col("at").alias("returned_at"), F.lit(length).alias("transfers"),
            (-F.col("amount")).cast("decimal(38,0)").alias("minus")).alias("end"))
        back = ends if back is None else back.unionByName(ends)
    best = back.groupBy(*GRAPH, "start").agg(F.min("end").alias("end")).select(
        *GRAPH, F.col("start.home").alias("src"), F.col("start.first").alias("dst"),
        F.col("start.sent_at").alias("at"), "end")
    return rows.join(best, [*MOVE, "at"]).select(
        "chain", "tx_hash", "event_index", "token", F.col("src").alias("wallet"), F.col("at").alias("sent_at"),
        F.col("raw_amount").alias("raw_sent"), "end.returned_at", "end.transfers",
        (-F.col("end.minus")).cast("decimal(38,0)").alias("raw_back"))
