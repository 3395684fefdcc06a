"""Cohort semantics on small hand-built rows.

Addresses, hashes and amounts below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignError, load_campaign_set
from dropsight.operators.cohort import direct_positions
from dropsight.plans import curated
from dropsight.plans.graph_reports import ordered_rank
from dropsight.sources.schemas import CAMPAIGNS, CLEAN_TRANSFERS

UNIT = 10 ** 18


def addr(name: str) -> str:
    return "0x" + name.encode().hex().rjust(40, "0")


D, T, U = addr("D"), addr("T"), addr("U")


def campaign_row(**over):
    row = dict(campaign_id="c1", chain="c", token_address=T.upper().replace("0X", "0x"),
               distributor_address=D, decimals=18,
               claim_start="2024-01-02 00:00:00", claim_end="2024-01-03 23:59:59 UTC",
               observe_start="2024-01-02 00:00:00", observe_end="2024-01-10 23:59:59",
               activity_start="2024-01-01", activity_end="2024-01-04",
               price_start="2024-01-01", price_end="2024-01-03",
               feed_start="2024-01-01", feed_end="2024-01-03",
               gas_start="2024-01-01", gas_end="2024-01-04", sold_at=1.0, kept_at=0.5)
    row.update(over)
    return row


def campaigns(spark, *rows):
    return load_campaign_set(spark.createDataFrame([campaign_row(**r) for r in rows] or
                                                   [campaign_row()], CAMPAIGNS))


# (time, tx, token, from, to, whole tokens)
GOLDEN = [
    ("2024-01-01 12:00:00", "t01", T, D, "Z", 100),
    ("2024-01-02 00:00:00", "t02", T, D, "A", 100),
    ("2024-01-02 09:00:10", "t03", T, "E", "X", 100),
    ("2024-01-02 10:00:20", "t04", T, D, "B", 100),
    ("2024-01-02 10:00:20", "t04", T, D, "C", 100),
    ("2024-01-02 10:01:50", "t05", T, D, "E", 100),
    ("2024-01-02 10:01:50", "t05", U, "X", "Y", 7),
    ("2024-01-03 08:00:00", "t06", T, D, "F", 0),
    ("2024-01-03 09:00:00", "t07", T, D, "D", 50),
    ("2024-01-03 23:59:59", "t08", T, D, "G", 100),
    ("2024-01-04 00:00:00", "t09", T, "A", "X", 150),
    ("2024-01-04 12:00:00", "t10", T, "B", "X", 50),
    ("2024-01-05 12:00:00", "t11", T, "C", "B", 75),
    ("2024-01-06 12:00:00", "t12", T, "X", "Y", 120),
    ("2024-01-11 00:00:00", "t13", T, "G", "X", 100),
]


def transfers(spark, rows=GOLDEN, scale=UNIT):
    out = []
    for i, (ts, tx, token, src, dst, amount) in enumerate(rows):
        when = datetime.fromisoformat(ts)
        src = src if src.startswith("0x") else addr(src)
        dst = None if dst is None else (dst if dst.startswith("0x") else addr(dst))
        raw = Decimal(amount) * scale
        out.append(("c", "0x" + tx.encode().hex().rjust(64, "0"), i, i, when, when.date(), token,
                    src, dst, raw, float(amount), None, when))
    return spark.createDataFrame(out, CLEAN_TRANSFERS)


def test_direct_cohort_sold_and_kept(spark):
    c = campaigns(spark)
    pos = {r["wallet"]: r for r in curated.wallet_positions(transfers(spark), c).collect()}
    sold = {w for w, r in pos.items() if r["is_sold"]}
    kept = {w for w, r in pos.items() if r["is_kept"]}
    assert sold == {addr(x) for x in "ADEF"}
    assert kept == {addr(x) for x in "BFG"}
    assert len(pos) == 7
    totals = curated.curated_token_retention(transfers(spark), c).collect()[0]
    assert totals["total_distributed"] == pytest.approx(550.0)
    assert totals["total_sold"] == pytest.approx(375.0)
    assert totals["pct_sold"] + totals["pct_not_sold"] == pytest.approx(100.0)


def test_distributor_left_out_of_cohort(spark):
    c = campaigns(spark)
    pos = direct_positions(transfers(spark), c, exclude_distributor=True).collect()
    assert {r["wallet"] for r in pos} == {addr(x) for x in "ABCEFG"}


def test_claim_sums_compare_exactly(spark):
    # 0.1 + 0.2 tokens received and 0.3 sent: a full sale in exact decimals.
    rows = [("2024-01-02 01:00:00", "a1", T, D, "A", Decimal("0.1")),
            ("2024-01-02 02:00:00", "a2", T, D, "A", Decimal("0.2")),
            ("2024-01-05 02:00:00", "a3", T, "A", "X", Decimal("0.3"))]
    out = curated.curated_wallet_behavior(transfers(spark, rows), campaigns(spark)).collect()[0]
    assert (out["sold_wallets"], out["kept_wallets"], out["total_wallets"]) == (1, 0, 1)


def test_one_unit_short_is_not_sold(spark):
    rows = [("2024-01-02 01:00:00", "b1", T, D, "A", Decimal(10 ** 21)),
            ("2024-01-05 02:00:00", "b2", T, "A", "X", Decimal(10 ** 21 - 1))]
    out = curated.curated_wallet_behavior(transfers(spark, rows, scale=1), campaigns(spark)).collect()[0]
    assert out["sold_wallets"] == 0


def test_empty_cohort_gives_one_row(spark):
    rows = [("2024-01-05 02:00:00", "e1", T, "A", "X", 5)]
    c = campaigns(spark)
    b = curated.curated_wallet_behavior(transfers(spark, rows), c).collect()
    r = curated.curated_token_retention(transfers(spark, rows), c).collect()
    assert [(x["sold_wallets"], x["total_wallets"], x["pct_sold"]) for x in b] == [(0, 0, None)]
    assert [(x["total_distributed"], x["pct_sold"]) for x in r] == [(None, None)]


def test_null_receiver_counts_in_tokens_not_wallets(spark):
    rows = [("2024-01-02 01:00:00", "n1", T, D, "A", 10),
            ("2024-01-02 02:00:00", "n2", T, D, None, 30)]
    c = campaigns(spark)
    b = curated.curated_wallet_behavior(transfers(spark, rows), c).collect()[0]
    r = curated.curated_token_retention(transfers(spark, rows), c).collect()[0]
    assert b["total_wallets"] == 1
    assert r["total_distributed"] == pytest.approx(40.0)


def test_unparsable_period_names_campaign_and_column(spark):
    bad = spark.createDataFrame([campaign_row(campaign_id="broken", claim_end="2024-13-40 00:00:00")],
                                CAMPAIGNS)
    with pytest.raises(CampaignError, match="broken.*claim_end"):
        load_campaign_set(bad)


def test_reversed_period_fails(spark):
    bad = spark.createDataFrame([campaign_row(gas_start="2024-02-01", gas_end="2024-01-01")],
                                CAMPAIGNS)
    with pytest.raises(CampaignError, match="gas_start"):
        load_campaign_set(bad)


def test_ordered_rank_splits_long_runs_of_equal_scores(spark):
    # Made-up scores: one group is mostly a single repeated score, one is all
    # ties, one has a single row; ranks must equal a full sort per group.
    rows = [("a", f"w{i:05d}", 0.5 if i % 3 else (i * 7919 % 1000) / 1000) for i in range(3000)]
    rows += [("b", f"v{i:03d}", 1.0) for i in range(200)] + [("c", "only", 0.1)]
    df = spark.createDataFrame(rows, "graph string, node string, score double")
    got = {(r["graph"], r["node"]): r["rank"]
           for r in ordered_rank(df, "graph", "score", "node", partitions=16).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        expected.update({(g, r[1]): i for i, r in enumerate(ordered, 1)})
    assert got == expected


def test_null_receivers_count_as_tokens_and_not_as_wallets(spark):
    # Positions made up for the test: one campaign with a NULL receiver only, one with a wallet too.
    from dropsight.operators.cohort import wallet_behavior

    class Campaigns:
        dimension = spark.createDataFrame([("a",), ("b",), ("c",)], "campaign_id string")

    classified = spark.createDataFrame(
        [("a", None, True, True), ("b", None, True, False), ("b", "0x1", False, True)],
        "campaign_id string, wallet string, is_sold boolean, is_kept boolean")
    found = {r[0]: tuple(r)[1:] for r in wallet_behavior(classified, Campaigns).collect()}
    assert found == {"a": (0, 0, 0, None, None), "b": (0, 1, 1, 0.0, 100.0), "c": (0, 0, 0, None, None)}
