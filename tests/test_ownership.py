"""Claimed tokens and first payments, followed step by step in plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dropsight.functions.addresses import ZERO_ADDRESS
from dropsight.operators.tracing import trace_tokens
from dropsight.plans.funding import funding_roots
from dropsight.reports import Workspace, trace_claimed_tokens
from dropsight.sources.schemas import AMOUNT

MOVES = "graph string, src string, dst string, at long, day long, amount long, issued boolean, rests boolean"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traced_tokens_equal_a_replay(spark, test_data, scale):
    w = Workspace(spark, f"{test_data}/{scale}")
    labels = {(r["chain"], r["address"]): r["category"] for r in w.labels.collect()}
    transfers = w.transfers.orderBy("block_timestamp", "tx_hash", "event_index").collect()
    expected = {}
    for c in w.campaigns.frame.collect():
        held, claimed = Counter(), 0
        for t in transfers:
            if (t["chain"], t["contract_address"]) != (c["chain"], c["token"]) \
                    or not c["claim_start"] <= t["block_timestamp"] <= c["observe_end"]:
                continue
            src, amount = t["from_address"], int(t["raw_amount"])
            if src == c["distributor"] and t["block_timestamp"] <= c["claim_end"]:
                claimed += amount
            elif src in (c["distributor"], ZERO_ADDRESS) or (c["chain"], src) in labels:
                continue
            else:
                amount = min(amount, held[src])
                held[src] -= amount
            held[t["to_address"]] += amount
        assert sum(held.values()) == claimed
        for holder, amount in held.items():
            if amount:
                kind = ("distributor" if holder == c["distributor"] else "burn" if holder == ZERO_ADDRESS
                        else "unknown" if holder is None else labels.get((c["chain"], holder), "wallet"))
                expected[c["campaign_id"], holder] = (kind, amount)
    rows = trace_claimed_tokens(spark, f"{test_data}/{scale}").collect()
    assert {(r[0], r[1]): (r[2], int(r[3])) for r in rows} == expected
    assert len(rows) == len(expected)


def _moves(spark, rows):
    return spark.createDataFrame(rows, MOVES).withColumn("amount", F.col("amount").cast(AMOUNT))


def test_tokens_come_back_and_pass_in_time_order(spark):
    moves = [("g", "d", "a", 1, 0, 10, True, False), ("g", "b", "c", 2, 0, 5, False, False),
             ("g", "a", "b", 3, 0, 6, False, False), ("g", "b", "a", 11, 1, 4, False, False),
             ("g", "a", "a", 12, 1, 3, False, False), ("g", "a", "x", 13, 1, 50, False, True),
             ("g", "b", None, 14, 1, 1, False, True)]
    held = trace_tokens(_moves(spark, moves)).collect()
    assert {(r["holder"], int(r["held"])) for r in held} == {("x", 8), ("b", 1), (None, 1)}
    assert trace_tokens(_moves(spark, [])).collect() == []


def test_a_long_chain_of_payers_has_one_root(spark):
    start = datetime(2025, 1, 1)
    chain = [("c", f"w{i}", f"w{i + 1}", start - timedelta(minutes=i), f"h{i}", 0, False) for i in range(1000)]
    # A payment in that came later than the payment out is no source of it.
    late = [("c", "y", "x", start, "h", 0, False), ("c", "x", "z", start + timedelta(1), "h", 0, False)]
    first = spark.createDataFrame(
        chain + late, "chain string, address string, payer string, time timestamp, tx string, n int, named boolean") \
        .withColumn("paid", F.struct("time", "tx", "n")).drop("time", "tx", "n")
    found = {r["address"]: (r["root"], r["depth"]) for r in funding_roots(first).collect()}
    assert found["w0"] == ("w1000", 1000) and found["w990"] == ("w1000", 10)
    assert found["y"] == ("x", 1) and found["x"] == ("z", 1)
