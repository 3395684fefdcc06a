"""Round trips, communities and implied prices against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from dropsight import reports
from dropsight.functions.addresses import ZERO_ADDRESS
from dropsight.operators import graph
from dropsight.operators.graph import label_communities
from dropsight.plans.round_trips import token_round_trips

DAY = timedelta(days=1)
TRANSFERS = "chain string, tx_hash string, event_index int, contract_address string, from_address string, " \
            "to_address string, block_timestamp timestamp, raw_amount decimal(38,0)"


def _trips(transfers, labelled, most):
    """Every way back, followed move by move."""
    sent = defaultdict(list)
    for t in transfers:
        ends = {t["from_address"], t["to_address"]}
        if t["raw_amount"] and t["raw_amount"] > 0 and len(ends) == 2 and not ends & {None, ZERO_ADDRESS} \
                and not any((t["chain"], end) in labelled for end in ends):
            sent[t["chain"], t["contract_address"], t["from_address"]].append(t)
    found = {}
    for start in [t for rows in sent.values() for t in rows]:
        ends, tips = [], [start]
        for length in range(2, most + 1):
            tips = [t for tip in tips for t in sent[tip["chain"], tip["contract_address"], tip["to_address"]]
                    if tip["block_timestamp"] < t["block_timestamp"] <= start["block_timestamp"] + DAY]
            ends += [(t["block_timestamp"], length, -t["raw_amount"]) for t in tips
                     if t["to_address"] == start["from_address"]]
        if ends:
            found[start["chain"], start["tx_hash"], start["event_index"]] = min(ends)
    return found


def _found(rows):
    return {(r["chain"], r["tx_hash"], r["event_index"]): (r["returned_at"], r["transfers"], -r["raw_back"])
            for r in rows.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_round_trips_equal_a_search(spark, test_data, scale):
    w = reports.Workspace(spark, f"{test_data}/{scale}")
    labelled = {(r["chain"], r["address"]) for r in w.labels.collect()}
    assert _found(reports.token_round_trips(spark, f"{test_data}/{scale}")) \
        == _trips(w.transfers.collect(), labelled, 3)


def test_round_trips_through_busy_wallets(spark):
    """Made-up transfers among seven wallets, many at the same time, with up to four moves."""
    start = datetime(2025, 1, 1)
    rows = [("c", f"h{n}", 0, "t", f"w{n * n % 7}", f"w{n * 5 % 6}", start + timedelta(hours=n * 7 % 90), Decimal(n % 9))
            for n in range(90)]
    transfers = spark.createDataFrame(rows, TRANSFERS)
    labels = spark.createDataFrame([("c", "w3", "exchange")], "chain string, address string, category string")
    expected = _trips(transfers.collect(), {("c", "w3")}, 4)
    assert {length for _, length, _ in expected.values()} >= {2, 3}
    assert _found(token_round_trips(transfers, labels, max_transfers=4)) == expected
    assert token_round_trips(transfers.limit(0), labels).count() == 0


def _communities(links, rounds=50):
    near = defaultdict(dict)
    for a, b, weight in links:
        near[a][b] = near[b][a] = weight
    labels = {node: node for node in near}
    for _ in range(rounds):
        new = {}
        for node, others in near.items():
            votes = Counter({labels[node]: max(others.values())})
            for other, weight in others.items():
                votes[labels[other]] += weight
            new[node] = min(votes, key=lambda label: (-votes[label], label))
        if new == labels:
            break
        labels = new
    return labels


@pytest.mark.parametrize("rounds", [1, 2, 7, 50])
def test_communities_equal_a_replay(spark, rounds):
    """Two made-up farms that share an exchange, a ring, and two stars whose centres swap labels."""
    links = [("hub", f"{farm}{n}", 1) for farm in "ab" for n in range(6)]
    links += [(f"{farm}0", f"{farm}{n}", 3) for farm in "ab" for n in range(1, 6)]
    links += [(f"r{n}", f"r{(n + 1) % 9}", 1 + n % 2) for n in range(9)]
    links += [("x", "y", 1), *((c, f"{c}{n}", 1) for c in "xy" for n in range(3))]
    found = label_communities(spark.createDataFrame(
        [("g", *link) for link in links], "graph string, src string, dst string, weight long"), rounds).collect()
    labels = {r["node"]: r["label"] for r in found}
    assert labels == _communities(links, rounds)
    assert rounds < 50 or labels["a1"] == labels["a5"] != labels["b1"] == labels["b5"]


def test_community_rounds_carry_no_names(spark, monkeypatch):
    """Names are long; only the links given and the list of names may hold them."""
    tables, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: tables.append({t for _, t in df.dtypes}) or cut(df))
    links = spark.createDataFrame([("g", "a", "b", 1), ("g", "b", "c", 2)],
                                  "graph string, src string, dst string, weight long")
    assert {r["label"] for r in label_communities(links).collect()} <= {"a", "b", "c"}
    assert len(tables) > 4 and sum("string" in types for types in tables) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recipient_communities(spark, test_data, scale):
    root = f"{test_data}/{scale}"
    w = reports.Workspace(spark, root)
    payments = w.payments.collect()
    got = {(r["campaign_id"], r["wallet"]): (r["community"], r["addresses"], r["recipients"])
           for r in reports.wallet_communities(spark, root).collect()}
    recipients = defaultdict(set)
    for campaign, wallet in got:
        recipients[campaign].add(wallet)
    expected = {}
    for c in w.campaigns.frame.collect():
        weights = Counter(tuple(sorted((p["from_address"], p["to_address"]))) for p in payments
                          if p["chain"] == c["chain"] and p["block_timestamp"] < c["claim_start"]
                          and p["raw_amount"] and p["raw_amount"] > 0 and p["from_address"] and p["to_address"]
                          and p["from_address"] != p["to_address"])
        labels = _communities([(a, b, n) for (a, b), n in weights.items()])
        here = recipients[c["campaign_id"]]
        labels |= {wallet: wallet for wallet in here - labels.keys()}
        every, members = Counter(labels.values()), Counter(labels[wallet] for wallet in here)
        for wallet in here:
            label = labels[wallet]
            expected[c["campaign_id"], wallet] = (label, every[label], members[label])
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_implied_prices_equal_a_replay(spark, test_data, scale):
    root = f"{test_data}/{scale}"
    w = reports.Workspace(spark, root)
    usd, raw, trades = Counter(), Counter(), Counter()
    for t in w.transfers.collect():
        if t["amount_usd"] and t["amount_usd"] > 0 and t["raw_amount"] and t["raw_amount"] > 0:
            key = t["chain"], t["contract_address"], t["block_timestamp"].date()
            usd[key] += float(t["amount_usd"])
            raw[key] += int(t["raw_amount"])
            trades[key] += 1
    priced = {key: (usd[key] / raw[key], 0, n) for key, n in trades.items()}
    swaps = [(s["chain"], s["block_timestamp"].date(), *side) for s in reports.token_swaps(spark, root).collect()
             for side in ((s["sold_token"], s["raw_sold"], s["bought_token"], s["raw_bought"]),
                          (s["bought_token"], s["raw_bought"], s["sold_token"], s["raw_sold"]))]
    new, number = priced, 0
    while new:
        number, paid, own, n = number + 1, Counter(), Counter(), Counter()
        for chain, day, token, amount, other, price in swaps:
            key = chain, token, day
            if key not in priced and (chain, other, day) in priced:
                paid[key] += int(price) * priced[chain, other, day][0]
                own[key] += int(amount)
                n[key] += 1
        new = {key: (paid[key] / own[key], number, n[key]) for key in n}
        priced = priced | new
    got = {(r["chain"], r["token"], r["day"]): (r["usd_per_unit"], r["round"], r["trades"])
           for r in reports.implied_token_prices(spark, root).collect()}
    assert got.keys() == priced.keys()
    for key, (price, *rest) in priced.items():
        assert got[key] == (pytest.approx(price, rel=1e-9), *rest)
