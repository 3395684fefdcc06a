"""Airdrops found from transfers feed the campaign reports."""

from __future__ import annotations

from dropsight import reports
from dropsight.campaigns import load_campaign_set
from dropsight.plans import curated, discovery
from dropsight.sources import clean


def test_found_airdrops_run_through_the_campaign_reports(spark, test_data):
    w = reports.Workspace(spark, f"{test_data}/sf0.001")
    found = discovery.find_airdrops(w.sources.multichain_transfers, w.campaigns.frame, min_recipients=20).cache()
    rows = found.collect()
    assert {r["campaign_id"] for r in rows} & {r["campaign_id"] for r in w.campaigns.frame.collect()}
    campaigns = load_campaign_set(discovery.as_campaigns(found, clean.clean_feed(w.sources.token_prices)))
    assert campaigns.count == len(rows)
    behavior = {r["campaign_id"]: r["total_wallets"]
                for r in curated.curated_wallet_behavior(w.transfers, campaigns).collect()}
    for r in rows:
        if r["campaign_id"]:
            name = "-".join((r["chain"], r["token"], r["distributor"], f"{r['started_at']:%Y%m%dT%H%M%S}"))
            # The providers differ in under 1% of transfers.
            assert abs(behavior[name] - r["recipients"]) <= max(2, 0.02 * r["recipients"])
