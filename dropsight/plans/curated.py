"""Campaign analyses on the curated provider's tables.

Inputs are the clean curated transfers and transactions
(:mod:`dropsight.sources.clean`) and a validated :class:`CampaignSet`.
Every analysis covers all campaigns in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import to_units
from dropsight.operators.activity import (
    activity_share,
    attach_campaign_days,
    daily_counts,
    daily_gas,
)
from dropsight.operators.cohort import (
    campaign_token_rows,
    classify_positions,
    direct_positions,
    token_totals,
    wallet_behavior,
)
from dropsight.operators.prices import implied_price_daily


def claim_transfers(transfers: DataFrame, campaigns: CampaignSet, kind: str = "claim",
                    pad_days: int = 0) -> DataFrame:
    """Transfers of each campaign's token sent by its distributor (any time in the envelope)."""
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", kind, pad_days=pad_days)
    return rows.filter(F.col("from_address") == F.col("distributor"))


def curated_activity_share(transfers: DataFrame, transactions: DataFrame,
                           campaigns: CampaignSet) -> DataFrame:
    """Per campaign and day: distributor transfers against all chain transactions."""
    claims = claim_transfers(transfers, campaigns, "activity")
    claims = claims.filter(F.to_date("block_timestamp").between(F.col("activity_start"),
                                                                F.col("activity_end")))
    claims_daily = daily_counts(claims, "block_timestamp", ("campaign_id",), "airdrop_tx_count")
    txs = campaigns.prune(transactions, "block_timestamp", "activity")
    per_chain = daily_counts(txs, "block_timestamp", ("chain",), "total_tx_count")
    totals = attach_campaign_days(per_chain, campaigns, "date", "activity_start", "activity_end") \
        .drop("chain")
    return activity_share(claims_daily, totals)


def curated_positions(transfers: DataFrame, campaigns: CampaignSet,
                      exclude_distributor: bool = False) -> DataFrame:
    """Direct-cohort positions in base units, classified sold/kept (NULL receiver kept)."""
    positions = direct_positions(transfers, campaigns, exclude_distributor=exclude_distributor)
    return classify_positions(positions, campaigns, scale=0)


def curated_wallet_behavior(transfers: DataFrame, campaigns: CampaignSet,
                            positions: DataFrame | None = None) -> DataFrame:
    """Per campaign: wallets that sent all they received, and that kept at least half.

    ``positions`` are stored :func:`curated_positions` of the same transfers, if there are any.
    """
    if positions is None:
        positions = curated_positions(transfers, campaigns)
    return wallet_behavior(positions, campaigns).select(
        "campaign_id", "sold_wallets", "kept_wallets", "total_wallets", "pct_sold", "pct_kept")


def curated_token_retention(transfers: DataFrame, campaigns: CampaignSet,
                            positions: DataFrame | None = None) -> DataFrame:
    """Per campaign: tokens distributed, sent on (capped per wallet) and kept.

    ``positions`` as in :func:`curated_wallet_behavior`.
    """
    if positions is None:
        positions = curated_positions(transfers, campaigns)
    totals = token_totals(positions, campaigns, scale=0)
    return totals.select(
        "campaign_id",
        F.col("total_received").alias("total_distributed"),
        F.col("total_sent").alias("total_sold"),
        F.col("total_kept").alias("total_not_sold"),
        "pct_sold",
        F.col("pct_kept").alias("pct_not_sold"),
    )


def curated_daily_price(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and feed-window day: implied price statistics and transfer count."""
    return implied_price_daily(transfers, campaigns).select(
        "campaign_id", "price_date", "avg_price", "min_price", "max_price", "transfer_count")


def curated_gas_daily(transactions: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign chain and gas-window day, at the paid gas price."""
    return daily_gas(transactions, campaigns, "effective_gas_price")


def wallet_positions(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and non-NULL claim recipient: received, sent, capped and class."""
    classified = curated_positions(transfers, campaigns)
    return classified.filter(F.col("wallet").isNotNull()).select(
        "campaign_id", "wallet", "received", "sent", "sent_capped", "is_sold", "is_kept")


def claim_recipients(transfers: DataFrame, campaigns: CampaignSet,
                     exclude_distributor: bool = False) -> DataFrame:
    """Per campaign, every receiver of claims (NULL receiver as one row), with the amount."""
    claims = claim_transfers(transfers, campaigns)
    claims = claims.filter(F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end")))
    if exclude_distributor:
        claims = claims.filter(~F.col("to_address").eqNullSafe(F.col("distributor")))
    return claims.groupBy("campaign_id", F.col("to_address").alias("wallet")).agg(
        F.sum("raw_amount").alias("received"), F.count(F.lit(1)).alias("claim_count"))


def cohort_outflow(transfers: DataFrame, campaigns: CampaignSet,
                   exclude_distributor: bool = False) -> DataFrame:
    """Per campaign, gross amount of the token each non-NULL recipient sent in observation."""
    positions = direct_positions(transfers, campaigns, exclude_distributor=exclude_distributor,
                                 keep_null_receiver=False)
    return positions.filter(F.col("send_count") > 0).select(
        "campaign_id", "wallet", "sent", "send_count")


def recipient_summary(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign: recipients, claims, tokens received and capped sent, claim span."""
    classified = curated_positions(transfers, campaigns)
    sums = classified.groupBy("campaign_id").agg(
        F.count("wallet").alias("num_recipients"),
        F.sum("claim_count").alias("claim_count"),
        F.sum("received").alias("_received"),
        F.sum("sent_capped").alias("_capped"),
        F.min("first_claim").alias("first_claim"),
        F.max("last_claim").alias("last_claim"),
    )
    dim = campaigns.dimension.select("campaign_id", "decimals")
    return dim.join(sums, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce("num_recipients", F.lit(0).cast("bigint")).alias("num_recipients"),
        F.coalesce("claim_count", F.lit(0).cast("bigint")).alias("claim_count"),
        to_units("_received", F.col("decimals")).alias("total_received"),
        to_units("_capped", F.col("decimals")).alias("total_sent"),
        "first_claim",
        "last_claim",
    )


def campaign_scorecard(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Wallet and token measures of all campaigns in one table."""
    classified = curated_positions(transfers, campaigns).filter(F.col("wallet").isNotNull())
    behavior = wallet_behavior(classified, campaigns)
    tokens = token_totals(classified, campaigns, scale=0) \
        .select("campaign_id", "total_received", "total_sent",
                F.col("pct_sold").alias("pct_tokens_sold"))
    return behavior.join(tokens, "campaign_id", "inner").select(
        "campaign_id", "sold_wallets", "kept_wallets", "total_wallets",
        F.col("pct_sold").alias("pct_wallets_sold"),
        F.col("pct_kept").alias("pct_wallets_kept"),
        "total_received",
        "total_sent",
        "pct_tokens_sold",
        (F.lit(100.0) - F.col("pct_tokens_sold")).alias("pct_tokens_kept"),
    )
