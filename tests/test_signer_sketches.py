"""Groups compared by stored sketches against exact sets of addresses."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dropsight import reports
from dropsight.plans import signer_sketches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_added_in_parts_match_exact_sets(spark, test_data, scale, tmp_path):
    w = reports.Workspace(spark, f"{test_data}/{scale}")
    transfers, transactions = w.sources.token_transfers, w.sources.chain_transactions
    late = F.col("inserted_timestamp") > F.lit("2025-05-01").cast("timestamp")
    # The later part is added twice, as after a lost job.
    for part in (~late, late, late):
        signer_sketches.add_to_sketches(str(tmp_path), transfers.filter(part), transactions.filter(part), w.campaigns)
    got = {(r[0], r[1]): tuple(r)[2:]
           for r in signer_sketches.compare_groups(spark, str(tmp_path), w.campaigns).collect()}

    signed = w.transactions.select("chain", F.to_date("block_timestamp").alias("day"), "from_address") \
        .distinct().collect()
    received = {(r["campaign_id"], r["wallet"]) for r in reports.claim_recipients(
        spark, f"{test_data}/{scale}").collect() if r["wallet"] is not None}
    campaigns = w.campaigns.frame.collect()
    groups = {}
    for c in campaigns:
        def users(first, last):
            return {r["from_address"] for r in signed if r["chain"] == c["chain"] and first <= r["day"] <= last}

        groups[c["campaign_id"], "after"] = (
            users(c["gas_start"], c["claim_start"].date() - timedelta(days=1)),
            users(c["claim_end"].date() + timedelta(days=1), c["gas_end"]))
        for d in campaigns:
            if c["campaign_id"] < d["campaign_id"]:
                groups[c["campaign_id"], d["campaign_id"]] = tuple(
                    {wallet for name, wallet in received if name == x["campaign_id"]} for x in (c, d))
    assert got.keys() == groups.keys()
    for key, (a, b) in groups.items():
        exact = (len(a), len(b), len(a | b), len(a & b))
        limits = [max(1, 0.03 * n) for n in (*exact[:3], exact[2])]
        assert all(abs(x - y) <= limit for x, y, limit in zip(got[key], exact, limits)), (key, got[key], exact)
