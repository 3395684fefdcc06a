"""Tokens sent, matched to those received by a plain queue per wallet."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from dropsight import reports


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_equal_a_queue(spark, test_data, scale):
    root = f"{test_data}/{scale}"
    w = reports.Workspace(spark, root)
    transfers = w.transfers.orderBy("block_timestamp", "tx_hash", "event_index").collect()
    quotes = defaultdict(list)
    for q in w.quotes.collect():
        quotes[q["chain"], q["token"], q["minute"].date()].append(q["price"])
    expected = {}
    for c in w.campaigns.frame.collect():
        rows = [t for t in transfers if (t["chain"], t["contract_address"]) == (c["chain"], c["token"])]
        recipients = {t["to_address"] for t in rows if t["from_address"] == c["distributor"]
                      and c["claim_start"] <= t["block_timestamp"] <= c["claim_end"]} - {None, c["distributor"]}

        def price(at):
            found = quotes.get((c["chain"], c["token"], at.date()))
            return sum(found) / len(found) / 10 ** c["decimals"] if found else None

        lots = defaultdict(deque)
        for t in rows:
            src, dst, at = t["from_address"], t["to_address"], t["block_timestamp"]
            if src == dst or not t["raw_amount"] or not c["claim_start"] <= at <= c["observe_end"]:
                continue
            if src in recipients:
                left, used = int(t["raw_amount"]), []
                while left and lots[src]:
                    when, amount = lots[src].popleft()
                    take = min(left, amount)
                    used.append((take, when))
                    left -= take
                    if amount > take:
                        lots[src].appendleft((when, amount - take))
                matched = sum(n for n, _ in used)
                held = bought = sold = None
                if matched:
                    held = sum(n * (at - when).total_seconds() for n, when in used) / matched / 86400
                    if all(price(when) is not None for _, when in used):
                        bought = sum(n * price(when) for n, when in used)
                    sold = None if price(at) is None else matched * price(at)
                expected[c["campaign_id"], t["tx_hash"], t["event_index"]] = (
                    src, int(t["raw_amount"]), matched, held, bought, sold)
            if dst in recipients:
                lots[dst].append((at, int(t["raw_amount"])))
    got = reports.recipient_sale_gains(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        wallet, sent, matched, *values = expected[r["campaign_id"], r["tx_hash"], r["event_index"]]
        assert (r["wallet"], int(r["raw_sent"]), int(r["raw_matched"])) == (wallet, sent, matched)
        for name, value in zip(("held_days", "usd_received", "usd_sent"), values):
            assert r[name] == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9))
    assert any(0 < m < s for _, s, m, *_ in expected.values()) or scale == "odd"
