"""Physical plans: filters reach the scan, no Python in the hot path, no Cartesian products."""

from __future__ import annotations

import pytest

from dropsight import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "curated_wallet_behavior", "curated_activity_share", "ledger_daily_price_legs",
    "ledger_wallet_behavior_legs", "recipient_send_sessions", "price_outliers",
    "reconcile_wallet_positions", "claim_gas_costs",
])
def test_no_python_and_no_cartesian(spark, test_data, name):
    text = plan_text(getattr(reports, name)(spark, f"{test_data}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filters_reach_the_scan_of_the_clean_table(spark, test_data, tmp_path):
    from dropsight.plans import curated
    from dropsight.reports import Workspace
    from dropsight.sources import ingest

    target = str(tmp_path / "transactions")
    ingest.ingest_chain_transactions(spark, f"{test_data}/sf0.001", target)
    campaigns = Workspace(spark, f"{test_data}/sf0.001").campaigns
    text = plan_text(curated.curated_gas_daily(spark.read.parquet(target), campaigns))
    scan = next(line for line in text.split("\n") if "FileScan" in line and "block_timestamp" in line)
    partition_filters = scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "chain" in partition_filters and "block_date" in partition_filters
    assert "GreaterThanOrEqual(block_timestamp" in scan


def test_positions_are_computed_once_in_a_plan_of_both_summaries(spark, test_data):
    root = f"{test_data}/sf0.001"
    both = reports.curated_wallet_behavior(spark, root).select("campaign_id", "pct_sold").union(
        reports.curated_token_retention(spark, root).select("campaign_id", "pct_sold"))
    both.collect()
    final = plan_text(both).split("Initial Plan", 1)[0]
    assert sum("Generate inline" in line for line in final.split("\n")) == 1


def test_scan_reads_only_needed_columns(spark, test_data):
    df = reports.curated_wallet_behavior(spark, f"{test_data}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<tx_hash:string,chain:string,block_number" not in text
