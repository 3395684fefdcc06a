"""Every report equals its DuckDB statement on the shared table sets."""

from __future__ import annotations

import pytest

from dropsight import reports
from dropsight.plans.reference_sql import statement, statement_names
from tests.oracle import assert_matches

# Key columns of each report (rows are matched on them).
KEYS = {
    "curated_activity_share": ["campaign_id", "date"],
    "curated_wallet_behavior": ["campaign_id"],
    "curated_token_retention": ["campaign_id"],
    "curated_daily_price": ["campaign_id", "price_date"],
    "curated_gas_daily": ["campaign_id", "tx_date"],
    "ledger_activity_share_legs": ["campaign_id", "date"],
    "ledger_activity_share_transfers": ["campaign_id", "date"],
    "ledger_wallet_behavior_legs": ["campaign_id"],
    "ledger_token_retention_legs": ["campaign_id"],
    "ledger_wallet_behavior_transfers": ["campaign_id"],
    "ledger_token_retention_transfers": ["campaign_id"],
    "ledger_daily_price_legs": ["campaign_id", "price_date"],
    "ledger_daily_price_transfers": ["campaign_id", "price_date"],
    "ledger_gas_daily": ["campaign_id", "tx_date"],
    "same_tx_recipients": ["campaign_id", "wallet"],
    "claim_recipients": ["campaign_id", "wallet"],
    "cohort_outflow": ["campaign_id", "wallet"],
    "wallet_positions": ["campaign_id", "wallet"],
    "recipient_summary": ["campaign_id"],
    "campaign_scorecard": ["campaign_id"],
    "load_campaigns": ["campaign_id"],
    "time_to_first_sale": ["campaign_id", "wallet"],
    "retention_curve": ["campaign_id", "day"],
    "claim_size_histogram": ["campaign_id", "bucket"],
    "retention_by_claim_size": ["campaign_id", "bucket"],
    "hourly_claims": ["campaign_id", "hour"],
    "cohort_net_balances": ["campaign_id", "wallet"],
    "top_recipients": ["campaign_id", "rank"],
    "outflow_destinations": ["campaign_id", "destination"],
    "cohort_destinations_topk": ["campaign_id", "rank"],
    "daily_sell_pressure": ["campaign_id", "day"],
    "hourly_sell_price_impact": ["campaign_id", "hour"],
    "recipient_send_sessions": ["campaign_id", "wallet", "session_no"],
    "early_senders": ["campaign_id", "wallet"],
    "airdrop_impact": ["campaign_id", "metric", "phase"],
    "recipient_activity_weeks": ["campaign_id", "is_new", "week"],
    "find_airdrops": ["chain", "token", "distributor", "started_at"],
    "token_swaps": ["chain", "tx_hash"],
    "token_holder_history": ["campaign_id", "day"],
    "sybil_funding_trees": ["campaign_id", "wallet"],
    "claim_gas_costs": ["campaign_id", "tx_date"],
    "claim_signers": ["campaign_id", "signed_by"],
    "campaign_claim_funnel": ["campaign_id", "claim_date"],
    "leg_wallet_behavior_all_chains": ["campaign_id"],
    "batched_claims": ["campaign_id", "tx_hash"],
    "new_signers_daily": ["chain", "tx_date"],
    "gas_price_spikes": ["chain", "tx_date"],
    "chain_token_volume_daily": ["chain", "token", "day"],
    "valued_transfers": [],
    "nearest_minute_valuation": [],
    "daily_vwap_price": ["campaign_id", "price_date"],
    "price_feed_conflicts": ["chain", "token", "minute"],
    "price_feed_gaps": ["chain", "token", "gap_start"],
    "price_outliers": [],
    "quarantine_transfers": [],
    "transfer_load_report": ["chain", "block_date"],
    "transaction_load_report": ["chain", "block_date"],
    "stale_partitions": ["source", "chain", "block_date"],
    "unpaired_legs": ["chain", "tx_hash", "event_index"],
    "transfers_to_legs": ["chain", "tx_hash", "event_index", "direction"],
    "reconcile_transfer_sources": [],
    "reconcile_activity_counts": ["campaign_id", "date"],
    "reconcile_wallet_positions": ["campaign_id", "wallet", "metric"],
    "reconcile_price_series": ["campaign_id", "price_date"],
    "reconcile_gas_series": ["campaign_id", "tx_date", "metric"],
    "ingest_token_transfers": ["chain", "tx_hash", "event_index"],
    "merge_transfer_updates": ["chain", "tx_hash", "event_index"],
    "stream_transfer_ingest": ["chain", "tx_hash", "event_index"],
    "ingest_chain_transactions": ["chain", "tx_hash"],
    "ingest_multichain_transfers": [],
    "ingest_transfer_legs": [],
    "ingest_token_prices": [],
    "stream_wallet_positions": ["campaign_id", "wallet"],
    "stream_hourly_claims": ["campaign_id", "hour"],
    "stream_gas_windows": ["chain", "window_start"],
    "stream_price_jumps": ["chain", "token", "minute"],
    "claim_anomalies": ["campaign_id", "tx_hash", "event_index", "issue"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statement_names())
def test_report_matches_statement(spark, test_data, name, scale):
    root = f"{test_data}/{scale}"
    df = getattr(reports, name)(spark, root)
    assert_matches(df, root, statement(name), KEYS.get(name, []))
