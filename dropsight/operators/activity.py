"""Daily activity share and daily gas statistics.

Both series are aggregated per (chain, day) before the campaign rows are
attached, so the large tables shuffle only their partial aggregates and
campaigns on the same chain reuse one chain-day result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import pct, to_units


def daily_counts(rows: DataFrame, time_col: str, keys: tuple[str, ...], name: str) -> DataFrame:
    """Row count per key and UTC date of ``time_col``."""
    return rows.groupBy(*keys, F.to_date(time_col).alias("date")).agg(
        F.count(F.lit(1)).alias(name))


def attach_campaign_days(per_chain_day: DataFrame, campaigns: CampaignSet, day_col: str,
                         start_col: str, end_col: str) -> DataFrame:
    """Chain-day rows for every campaign on that chain whose window holds the day."""
    dim = campaigns.dimension.select("campaign_id", F.col("chain").alias("_c_chain"),
                                     start_col, end_col)
    joined = per_chain_day.join(dim, (per_chain_day["chain"] == dim["_c_chain"])
                                & F.col(day_col).between(F.col(start_col), F.col(end_col)))
    return joined.drop("_c_chain", start_col, end_col)


def activity_share(claims_daily: DataFrame, totals_daily: DataFrame) -> DataFrame:
    """Align daily claim counts with daily totals (full outer join, zero-filled).

    Inputs carry (campaign_id, date, airdrop_tx_count) and (campaign_id,
    date, total_tx_count).  A day absent from both gets no row; the share is
    NULL without a total and may exceed 100.
    """
    joined = claims_daily.join(totals_daily, ["campaign_id", "date"], "full")
    return joined.select(
        "campaign_id",
        "date",
        F.coalesce("airdrop_tx_count", F.lit(0).cast("bigint")).alias("airdrop_tx_count"),
        F.coalesce("total_tx_count", F.lit(0).cast("bigint")).alias("total_tx_count"),
    ).select("*", pct("airdrop_tx_count", "total_tx_count").alias("pct_airdrop_txs"))


def window_filter(time_col: str, start: Column, end: Column) -> Column:
    return F.col(time_col).between(start, end)


def daily_gas(transactions: DataFrame, campaigns: CampaignSet, price_col: str) -> DataFrame:
    """Per campaign and UTC day of its gas window: count, fees, mean price, signers.

    Fees are the exact decimal sum of gas_used * price, converted to ETH at
    the end; a NULL price adds nothing (NULL when every price is NULL).  The
    mean price is the exact sum over the non-NULL count, in gwei.  Distinct
    signers are exact.
    """
    pruned = campaigns.prune(transactions, "block_timestamp", "gas")
    per_day = pruned.groupBy("chain", F.to_date("block_timestamp").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(F.col("gas_used").cast("decimal(20,0)") * F.col(price_col)).alias("_fee"),
        F.sum(price_col).alias("_price_sum"),
        F.count(price_col).alias("_price_n"),
        F.count_distinct("from_address").alias("unique_wallets"),
    )
    attached = attach_campaign_days(per_day, campaigns, "tx_date", "gas_start", "gas_end")
    return attached.select(
        "campaign_id",
        "tx_date",
        "tx_count",
        to_units("_fee", 18).alias("total_gas_cost_eth"),
        (F.try_divide(F.col("_price_sum").cast("double"), F.col("_price_n")) / F.lit(1e9))
        .alias("avg_gas_price_gwei"),
        "unique_wallets",
    )
