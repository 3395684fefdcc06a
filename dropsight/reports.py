"""Report jobs: each takes a session and the folder holding the provider
tables, and returns the report as a DataFrame.

Each job reads the provider files under their declared schemas, cleans
them (latest load per key for curated tables, verbatim repeats removed for
ledger tables), validates the campaign table and runs the analysis for every
campaign in one plan.  Nothing is collected except the one-row campaign
summary used for validation and scan pruning.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet, load_campaign_set, load_campaigns as _load_campaigns
from dropsight.plans import (
    adoption,
    chain_reports,
    claim_transactions,
    cohort_reports,
    curated,
    discovery,
    funding,
    graph_reports,
    implied_prices,
    ledger,
    ownership,
    price_reports,
    quality,
    reconcile_reports,
    round_trips,
    sale_gains,
    signer_sketches,
    wallet_models,
)
from dropsight.plans import refresh, updates
from dropsight.streaming import jobs as streams
from dropsight.sources import clean, ingest
from dropsight.sources.readers import Sources, read_table
from dropsight.sources.storage import ensure_checkpoint_dir, new_run_folder


log = logging.getLogger(__name__)


class Workspace:
    """Clean views of the provider tables under one folder, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.sources = Sources(spark, root)

    @cached_property
    def campaigns(self) -> CampaignSet:
        return load_campaign_set(self.sources.campaigns)

    @property
    def transfers(self) -> DataFrame:
        return clean.clean_transfers(self.sources.token_transfers)

    @property
    def transactions(self) -> DataFrame:
        return clean.clean_transactions(self.sources.chain_transactions)

    @property
    def payments(self) -> DataFrame:
        return clean.clean_payments(self.sources.native_transfers)

    @property
    def labels(self) -> DataFrame:
        return clean.clean_labels(self.sources.address_labels)

    @property
    def ledger_transfers(self) -> DataFrame:
        return clean.clean_ledger_transfers(self.sources.multichain_transfers)

    @property
    def legs(self) -> DataFrame:
        return clean.clean_legs(self.sources.transfer_legs)

    @property
    def quotes(self) -> DataFrame:
        return clean.feed_quotes(self.sources.token_prices)

    @property
    def loaded_transfers(self) -> DataFrame:
        """Curated transfers as loaded (normalised, repeats and reloads kept)."""
        return clean.normalize_transfers(self.sources.token_transfers)

    @property
    def loaded_transactions(self) -> DataFrame:
        """Curated transactions as loaded (normalised, repeats and reloads kept)."""
        return clean.normalize_transactions(self.sources.chain_transactions)


# Campaign parameters -------------------------------------------------------

def load_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated campaign periods with lower-case addresses."""
    return _load_campaigns(Sources(spark, root).campaigns)


# Curated provider ----------------------------------------------------------

def curated_activity_share(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.curated_activity_share(w.transfers, w.transactions, w.campaigns)


def curated_wallet_behavior(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.curated_wallet_behavior(w.transfers, w.campaigns)


def curated_token_retention(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.curated_token_retention(w.transfers, w.campaigns)


def curated_daily_price(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.curated_daily_price(w.transfers, w.campaigns)


def curated_gas_daily(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.curated_gas_daily(w.transactions, w.campaigns)


def claim_recipients(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.claim_recipients(w.transfers, w.campaigns)


def cohort_outflow(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.cohort_outflow(w.transfers, w.campaigns)


def wallet_positions(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.wallet_positions(w.transfers, w.campaigns)


def recipient_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.recipient_summary(w.transfers, w.campaigns)


def campaign_scorecard(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return curated.campaign_scorecard(w.transfers, w.campaigns)


# Ledger provider -----------------------------------------------------------

def ledger_activity_share_legs(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_activity_share_legs(w.legs, w.campaigns)


def ledger_activity_share_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_activity_share_transfers(w.ledger_transfers, w.campaigns)


def same_tx_recipients(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.same_tx_cohort(w.legs, w.campaigns)


def ledger_wallet_behavior_legs(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_wallet_behavior_legs(w.legs, w.campaigns)


def ledger_token_retention_legs(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_token_retention_legs(w.legs, w.campaigns)


def leg_wallet_behavior_all_chains(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.leg_wallet_behavior_all_chains(clean.transfers_to_legs(w.transfers), w.campaigns)


def ledger_wallet_behavior_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_wallet_behavior_transfers(w.ledger_transfers, w.campaigns)


def ledger_token_retention_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_token_retention_transfers(w.ledger_transfers, w.campaigns)


def ledger_daily_price_legs(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_daily_price_legs(w.legs, w.quotes, w.campaigns)


def ledger_daily_price_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_daily_price_transfers(w.ledger_transfers, w.quotes, w.campaigns)


def ledger_gas_daily(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return ledger.ledger_gas_daily(w.transactions, w.campaigns)


# Recipient behaviour ---------------------------------------------------------

def time_to_first_sale(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.time_to_first_sale(w.transfers, w.campaigns)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.retention_curve(w.transfers, w.campaigns)


def claim_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.claim_size_histogram(w.transfers, w.campaigns)


def retention_by_claim_size(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.retention_by_claim_size(w.transfers, w.campaigns)


def hourly_claims(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.hourly_claims(w.transfers, w.campaigns)


def cohort_net_balances(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.cohort_net_balances(w.transfers, w.campaigns)


def top_recipients(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.top_recipients(w.transfers, w.campaigns, k)


def outflow_destinations(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.outflow_destinations(w.transfers, w.campaigns)


def cohort_destinations_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.cohort_destinations_topk(w.transfers, w.campaigns, k)


def daily_sell_pressure(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.daily_sell_pressure(w.transfers, w.quotes, w.campaigns)


def hourly_sell_price_impact(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.hourly_sell_price_impact(w.transfers, w.quotes, w.campaigns)


def recipient_send_sessions(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.recipient_send_sessions(w.transfers, w.campaigns)


def early_senders(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.early_senders(w.transfers, w.campaigns)


def claim_anomalies(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.claim_anomalies(w.transfers, w.campaigns)


def approx_claim_quantiles(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return cohort_reports.approx_claim_quantiles(w.transfers, w.campaigns)


# Claim transactions ------------------------------------------------------------

def claim_gas_costs(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return claim_transactions.claim_gas_costs(w.transfers, w.transactions, w.campaigns)


def claim_signers(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return claim_transactions.claim_signers(w.transfers, w.transactions, w.campaigns)


def batched_claims(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return claim_transactions.batched_claims(w.transfers, w.transactions, w.campaigns)


def campaign_claim_funnel(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return claim_transactions.campaign_claim_funnel(w.transfers, w.transactions, w.campaigns)


# Chains ------------------------------------------------------------------------

def new_signers_daily(spark: SparkSession, root: str) -> DataFrame:
    return chain_reports.new_signers_daily(Workspace(spark, root).transactions)


def gas_price_spikes(spark: SparkSession, root: str) -> DataFrame:
    return chain_reports.gas_price_spikes(Workspace(spark, root).transactions)


def chain_token_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return chain_reports.chain_token_volume_daily(Workspace(spark, root).ledger_transfers)


def approx_daily_signers(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return chain_reports.approx_daily_signers(w.loaded_transactions, w.loaded_transfers)


def approx_gas_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return chain_reports.approx_gas_quantiles(Workspace(spark, root).transactions)


# Prices ------------------------------------------------------------------------

def valued_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return price_reports.valued_transfers(w.ledger_transfers, w.quotes, w.campaigns)


def nearest_minute_valuation(spark: SparkSession, root: str,
                             tolerance_minutes: int = 5) -> DataFrame:
    w = Workspace(spark, root)
    return price_reports.nearest_minute_valuation(w.ledger_transfers, w.quotes, w.campaigns,
                                                  tolerance_minutes)


def daily_vwap_price(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return price_reports.daily_vwap_price(w.transfers, w.campaigns)


def price_feed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return price_reports.price_feed_conflicts(Workspace(spark, root).quotes)


def price_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    return price_reports.price_feed_gaps(Workspace(spark, root).quotes)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return price_reports.price_outliers(Workspace(spark, root).quotes)


# Load quality ------------------------------------------------------------------

def quarantine_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Set aside raw transfer rows breaking a load rule; writes the quarantine table."""
    src = Sources(spark, root)
    path = new_run_folder(spark, "quarantine_transfers")
    counts = quality.write_quarantine(
        quality.quarantine_transfers(src.token_transfers, src.token_prices), path)
    log.info("quarantined transfer rows per rule: %s", counts)
    return spark.read.parquet(path)


def transfer_load_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.transfer_load_report(Sources(spark, root).token_transfers)


def transaction_load_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.transaction_load_report(Sources(spark, root).chain_transactions)


def stale_partitions(spark: SparkSession, root: str,
                     cutoff: str = "2025-06-01 00:00:00") -> DataFrame:
    src = Sources(spark, root)
    return quality.stale_partitions(src.token_transfers, src.chain_transactions, cutoff)


def unpaired_legs(spark: SparkSession, root: str) -> DataFrame:
    """Leg groups that do not pair up; writes them as a quarantine table."""
    path = new_run_folder(spark, "unpaired_legs")
    quality.write_quarantine(quality.unpaired_legs(Sources(spark, root).transfer_legs), path, None)
    return spark.read.parquet(path)


def transfers_to_legs(spark: SparkSession, root: str) -> DataFrame:
    return clean.transfers_to_legs(Workspace(spark, root).transfers)


# Provider reconciliation -------------------------------------------------------

def reconcile_transfer_sources(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return reconcile_reports.reconcile_transfer_sources(w.transfers, w.ledger_transfers)


def reconcile_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return reconcile_reports.reconcile_activity_counts(w.transfers, w.ledger_transfers,
                                                       w.campaigns)


def reconcile_wallet_positions(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return reconcile_reports.reconcile_wallet_positions(w.transfers, w.ledger_transfers,
                                                        w.campaigns)


def reconcile_price_series(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return reconcile_reports.reconcile_price_series(w.transfers, w.ledger_transfers, w.quotes,
                                                    w.campaigns)


def reconcile_gas_series(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return reconcile_reports.reconcile_gas_series(w.transactions, w.campaigns)


# Ingest jobs -------------------------------------------------------------------
# Each writes its table into a new folder under the session's checkpoint
# folder and returns the stored table.

def ingest_token_transfers(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_folder(spark, "token_transfers")
    ingest.ingest_token_transfers(spark, root, target)
    return ingest.read_clean_transfers(spark, target)


def ingest_chain_transactions(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_folder(spark, "chain_transactions")
    ingest.ingest_chain_transactions(spark, root, target)
    return spark.read.parquet(target).select(*clean.TRANSACTION_COLUMNS)


def ingest_multichain_transfers(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_folder(spark, "multichain_transfers")
    ingest.ingest_multichain_transfers(spark, root, target)
    return spark.read.parquet(target).select(*clean.LEDGER_TRANSFER_COLUMNS)


def ingest_transfer_legs(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_folder(spark, "transfer_legs")
    ingest.ingest_transfer_legs(spark, root, target)
    return spark.read.parquet(target).select(*clean.LEG_COLUMNS)


def ingest_token_prices(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_folder(spark, "token_prices")
    ingest.ingest_token_prices(spark, root, target)
    return spark.read.parquet(target).select(*clean.FEED_COLUMNS)


def merge_transfer_updates(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Build the table from rows loaded before ``cutoff``, then upsert the rest.

    The default cutoff is the median load time.  The result equals the
    ingest of the whole file whatever the cutoff.
    """
    raw = read_table(spark, root, "token_transfers")
    if cutoff is None:
        cutoff = raw.select(F.date_format(F.timestamp_micros(F.percentile_approx(
            F.unix_micros("inserted_timestamp"), 0.5, 10_000)), "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .alias("t")).collect()[0]["t"]
    limit = F.lit(cutoff).cast("timestamp")
    table = new_run_folder(spark, "merged_transfers")
    ingest.merge_transfer_updates(spark, table, raw.filter(F.col("inserted_timestamp") < limit))
    ingest.merge_transfer_updates(spark, table, raw.filter(F.col("inserted_timestamp") >= limit))
    return ingest.read_clean_transfers(spark, table)


def resume_transfer_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the curated transfer file in load-day batches into a new table."""
    folder = new_run_folder(spark, "resumable_transfers")
    ingest.resume_transfer_ingest(spark, root, f"{folder}/table", f"{folder}/progress")
    return ingest.resumed_transfers(spark, f"{folder}/table", f"{folder}/progress").select(
        "chain", "tx_hash", "event_index", "block_timestamp", "raw_amount", "amount_usd",
        "inserted_timestamp")


def update_stored_reports(spark: SparkSession, root: str,
                          cutoff: str = "2025-06-01 00:00:00") -> DataFrame:
    """Store tables and reports from the rows loaded up to ``cutoff``, add the rest, list what changed."""
    campaigns = load_campaign_set(read_table(spark, root, "campaigns"))
    raw = [read_table(spark, root, name) for name in ("token_transfers", "chain_transactions")]
    folder = new_run_folder(spark, "stored_reports")
    loaded, limit = F.col("inserted_timestamp"), F.lit(cutoff).cast("timestamp")
    updates.update_stored_reports(spark, folder, campaigns, *[t.filter(loaded <= limit) for t in raw])
    return updates.update_stored_reports(spark, folder, campaigns, *[t.filter(loaded > limit) for t in raw])


def refresh_airdrop_reports(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all sources, rebuild every campaign report and publish them."""
    output = new_run_folder(spark, "dashboards")
    return refresh.refresh_airdrop_reports(spark, root, output)


# Streaming jobs ------------------------------------------------------------------
# The provider file is read as a file stream; state, output and the stream
# checkpoint go to a new folder under the session's checkpoint folder.

def _stream_source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet*"


def stream_transfer_ingest(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "stream_transfer_ingest")
    table = streams.stream_transfer_ingest(spark, _stream_source(root, "token_transfers"), folder)
    return table.select("chain", "tx_hash", "event_index", "block_timestamp", "block_date",
                        "contract_address", "from_address", "to_address", "raw_amount", "amount",
                        "amount_usd", "inserted_timestamp")


def stream_hourly_claims(spark: SparkSession, root: str) -> DataFrame:
    campaigns = Workspace(spark, root).campaigns
    folder = new_run_folder(spark, "stream_hourly_claims")
    return streams.stream_hourly_claims(spark, _stream_source(root, "token_transfers"), campaigns,
                                        folder)


def stream_wallet_positions(spark: SparkSession, root: str) -> DataFrame:
    campaigns = Workspace(spark, root).campaigns
    folder = new_run_folder(spark, "stream_wallet_positions")
    return streams.stream_wallet_positions(spark, _stream_source(root, "token_transfers"),
                                           campaigns, folder)


def stream_gas_windows(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "stream_gas_windows")
    return streams.stream_gas_windows(spark, _stream_source(root, "chain_transactions"), folder)


def stream_price_jumps(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "stream_price_jumps")
    return streams.stream_price_jumps(spark, _stream_source(root, "token_prices"), folder)


# Transfer graphs -----------------------------------------------------------------

def cohort_transfer_clusters(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return graph_reports.cohort_transfer_clusters(w.transfers, w.campaigns)


def hops_from_distributor(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return graph_reports.hops_from_distributor(w.transfers, w.campaigns)


def destination_hops_value(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return graph_reports.destination_hops_value(w.transfers, w.campaigns)


def wallet_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return graph_reports.wallet_flow_rank(w.transfers, w.campaigns)


# Wallet models -------------------------------------------------------------------

def seller_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Test-wallet full-seller scores; the fitted model is saved and its ROC AUC logged."""
    w = Workspace(spark, root)
    result = wallet_models.seller_prediction(w.transfers, w.transactions, w.campaigns,
                                             model_path=new_run_folder(spark, "seller_model"))
    return result.scores


def sybil_wallet_scoring(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return wallet_models.sybil_wallet_scoring(w.transfers, w.transactions, w.campaigns)


# Adoption ------------------------------------------------------------------

def airdrop_impact(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return adoption.airdrop_impact(w.transactions, w.campaigns)


def recipient_activity_weeks(spark: SparkSession, root: str) -> DataFrame:
    w = Workspace(spark, root)
    return adoption.recipient_activity_weeks(w.transfers, w.transactions, w.campaigns)


# Ownership and funding -----------------------------------------------------

def trace_claimed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where claimed tokens rest at the end of observation: wallets, exchanges, bridges or burned."""
    w = Workspace(spark, root)
    return ownership.trace_claimed_tokens(w.transfers, w.labels, w.campaigns)


def token_holder_history(spark: SparkSession, root: str) -> DataFrame:
    """How many addresses hold each campaign's token, day by day, and how concentrated it is."""
    w = Workspace(spark, root)
    return ownership.token_holder_history(w.transfers, w.campaigns)


def token_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Swaps of one token for another, told apart from mere transfers."""
    w = Workspace(spark, root)
    return ownership.token_swaps(w.transfers, w.transactions, w.campaigns)


def sybil_funding_trees(spark: SparkSession, root: str) -> DataFrame:
    """Recipients grouped by the wallet that first paid for them, however many hands ago."""
    w = Workspace(spark, root)
    return funding.sybil_funding_trees(w.transfers, w.payments, w.labels, w.campaigns)


def wallet_communities(spark: SparkSession, root: str) -> DataFrame:
    """Recipients grouped by who paid whom before the airdrop; farms sharing an exchange stay apart."""
    w = Workspace(spark, root)
    return funding.wallet_communities(w.transfers, w.payments, w.campaigns)


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Transfers whose token returns to its sender within a day, a sign of faked activity."""
    w = Workspace(spark, root)
    return round_trips.token_round_trips(w.transfers, w.labels)


def implied_token_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily token prices, those of unpriced tokens taken from their swaps for priced ones."""
    w = Workspace(spark, root)
    return implied_prices.implied_token_prices(w.transfers, w.transactions)


def recipient_sale_gains(spark: SparkSession, root: str) -> DataFrame:
    """Per send of a recipient: how long its tokens were held, and their value then and now."""
    ensure_checkpoint_dir(spark)
    w = Workspace(spark, root)
    return sale_gains.recipient_sale_gains(w.transfers, w.quotes, w.campaigns)


def stored_signer_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store daily sketches of signers and recipients; compare groups of them by the sketches alone."""
    w = Workspace(spark, root)
    folder = new_run_folder(spark, "signer_sketches")
    signer_sketches.add_to_sketches(folder, w.sources.token_transfers, w.sources.chain_transactions, w.campaigns)
    return signer_sketches.compare_groups(spark, folder, w.campaigns)


def find_airdrops(spark: SparkSession, root: str) -> DataFrame:
    """Every airdrop on all chains, found from transfers; also stored as campaign rows."""
    w = Workspace(spark, root)
    folder = new_run_folder(spark, "airdrops")
    discovery.find_airdrops(w.sources.multichain_transfers, w.campaigns.frame).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    discovery.as_campaigns(found, clean.clean_feed(w.sources.token_prices)) \
        .write.parquet(f"{folder}/campaigns.parquet")
    return found
