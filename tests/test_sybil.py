"""Sybil scores on a planted farm; all wallets and transfers are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from dropsight.plans.wallet_models import sybil_wallet_scoring
from dropsight.sources.schemas import CLEAN_TRANSACTIONS
from tests.test_semantics import D, T, U, addr, campaigns, transfers


def test_farm_scores_above_customers_of_one_exchange(spark):
    start = datetime(2024, 1, 2)
    rows = []

    def wallet(name: str, funder: str, claim: datetime, amount: int, exit_to: str) -> None:
        rows.append(((claim - timedelta(hours=30)).isoformat(), f"f{name}", U, funder, name, 1))
        rows.append((claim.isoformat(), f"c{name}", T, D, name, amount))
        rows.append(((claim + timedelta(hours=20)).isoformat(), f"s{name}", T, name, exit_to, 1))

    for n in range(60):
        # Customers share funder and exit with each other, but nothing else.
        wallet(f"p{n}", "EXCH", start + timedelta(minutes=37 * n), 100 + n, "EXCH")
    for n in range(8):
        wallet(f"q{n}", "BOSS", start + timedelta(hours=5, seconds=n), 50, "SINK")
    none = spark.createDataFrame([], CLEAN_TRANSACTIONS)
    found = sybil_wallet_scoring(transfers(spark, rows), none, campaigns(spark)).collect()
    scores = {r["wallet"]: r["score"] for r in found}
    farm = [scores.pop(addr(f"q{n}")) for n in range(8)]
    assert len(scores) == 60
    assert min(farm) > 0.9
    assert max(scores.values()) < 0.3
    assert {r["funder_group"] for r in found if r["wallet"] == addr("q1")} == {8}


def test_lone_recipient_scores_zero(spark):
    rows = [("2024-01-02 01:00:00", "c", T, D, "A", 5)]
    none = spark.createDataFrame([], CLEAN_TRANSACTIONS)
    found = sybil_wallet_scoring(transfers(spark, rows), none, campaigns(spark)).collect()
    assert [(r["wallet"], r["score"]) for r in found] == [(addr("A"), 0.0)]
