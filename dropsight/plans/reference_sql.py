"""DuckDB statements that state independently what the reports return.

Each report with a fixed answer has a ``.sql`` file in ``sql/`` named after
it.  A statement is the shared prelude (``clean_tables.sql``, the clean
forms of the provider tables), any helper blocks it continues, and the
report's own body; it runs over the provider tables registered as views
under their own names.  The test suite compares every report with its
statement.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Helper blocks (continuations of the WITH list) each report builds on.
_HELPERS: dict[str, tuple[str, ...]] = {
    "curated_wallet_behavior": ("direct_positions",),
    "curated_token_retention": ("direct_positions",),
    "wallet_positions": ("direct_positions",),
    "claim_recipients": ("direct_positions",),
    "cohort_outflow": ("direct_positions",),
    "recipient_summary": ("direct_positions",),
    "campaign_scorecard": ("direct_positions",),
    "time_to_first_sale": ("direct_positions",),
    "retention_curve": ("direct_positions",),
    "claim_size_histogram": ("direct_positions",),
    "retention_by_claim_size": ("direct_positions",),
    "hourly_claims": ("direct_positions",),
    "cohort_net_balances": ("direct_positions",),
    "top_recipients": ("direct_positions",),
    "outflow_destinations": ("direct_positions",),
    "cohort_destinations_topk": ("direct_positions",),
    "daily_sell_pressure": ("direct_positions",),
    "hourly_sell_price_impact": ("direct_positions",),
    "recipient_send_sessions": ("direct_positions",),
    "early_senders": ("direct_positions",),
    "recipient_activity_weeks": ("direct_positions",),
    "claim_anomalies": ("direct_positions",),
    "token_swaps": ("direct_positions",),
    "sybil_funding_trees": ("direct_positions",),
    "reconcile_wallet_positions": ("direct_positions",),
    "claim_signers": ("claim_txs",),
    "batched_claims": ("claim_txs",),
    "claim_gas_costs": ("claim_txs",),
    "campaign_claim_funnel": ("claim_txs",),
    "stream_wallet_positions": ("direct_positions",),
    "stream_hourly_claims": ("direct_positions",),
    "same_tx_recipients": ("same_tx_positions",),
    "ledger_wallet_behavior_legs": ("same_tx_positions",),
    "ledger_token_retention_legs": ("same_tx_positions",),
    "ledger_wallet_behavior_transfers": ("ledger_transfer_positions",),
    "ledger_token_retention_transfers": ("ledger_transfer_positions",),
}


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def statement_names() -> list[str]:
    """Reports that have a statement."""
    skip = {"clean_tables"} | {h for hs in _HELPERS.values() for h in hs}
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem not in skip)


def statement(name: str) -> str:
    """The full DuckDB statement for a report."""
    parts = [_read("clean_tables")]
    parts += [_read(h) for h in _HELPERS.get(name, ())]
    parts.append(_read(name))
    return "\n".join(parts)
