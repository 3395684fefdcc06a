"""The campaign analyses on the data providers' own tables, as dashboard series.

One provider curates its data: per chain a transfer table, one with USD values
and a transaction table.  The other keeps ledgers: transfer legs of one chain,
transfers of all chains, minute prices and a transaction table per chain.
Adapters bring them into this library's layouts, so each provider's figures
come from the same analyses as every other report.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.plans import curated, ledger
from dropsight.sources import clean
from dropsight.sources.adapters import (
    curated_transactions_of_chain,
    curated_transfers_of_chain,
    ledger_transfers_of_chains,
    legs_of_chain,
)

SERIES = ("provider", "campaign_id", "analysis")
DAYS = ("date", "price_date", "tx_date")


@dataclass(frozen=True)
class CuratedTables:
    """One chain's tables of the curated provider."""

    transfers: DataFrame
    valued_transfers: DataFrame
    transactions: DataFrame


@dataclass(frozen=True)
class LedgerTables:
    """The ledger provider's tables; legs cover ``leg_chain`` only."""

    leg_chain: str
    legs: DataFrame
    transfers: DataFrame
    prices: DataFrame
    transactions: Mapping[str, DataFrame]


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _series(provider: str, analysis: str, report: DataFrame) -> DataFrame:
    """A report as one row per result row and measure, numbered by day within its series."""
    day = next((c for c in DAYS if c in report.columns), None)
    measures = [c for c in report.columns if c not in ("campaign_id", day)]
    order = Window.partitionBy("campaign_id").orderBy("day")
    return report.select(
        F.lit(provider).alias("provider"), "campaign_id", F.lit(analysis).alias("analysis"),
        (F.col(day) if day else F.lit(None)).cast("date").alias("day"),
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                  for m in measures]).alias("values")) \
        .withColumn("position", F.row_number().over(order)) \
        .select(*SERIES, "day", "position", F.inline("values"))


def curated_series(tables: Mapping[str, CuratedTables], campaigns: CampaignSet) -> DataFrame:
    """The five analyses on the curated provider's tables, given by chain."""
    transfers = clean.clean_transfers(_union(
        [curated_transfers_of_chain(t.transfers, chain) for chain, t in tables.items()]))
    valued = clean.clean_transfers(_union(
        [curated_transfers_of_chain(t.valued_transfers, chain) for chain, t in tables.items()]))
    transactions = clean.clean_transactions(_union(
        [curated_transactions_of_chain(t.transactions, chain) for chain, t in tables.items()]))
    reports = {
        "activity_share": curated.curated_activity_share(transfers, transactions, campaigns),
        "wallet_behavior": curated.curated_wallet_behavior(transfers, campaigns),
        "token_retention": curated.curated_token_retention(transfers, campaigns),
        "daily_price": curated.curated_daily_price(valued, campaigns),
        "gas_daily": curated.curated_gas_daily(transactions, campaigns),
    }
    return _union([_series("curated", name, report) for name, report in reports.items()])


def ledger_series(tables: LedgerTables, leg_campaigns: CampaignSet, transfer_campaigns: CampaignSet) -> DataFrame:
    """The five analyses on the ledger provider's tables.

    ``leg_campaigns`` are judged by transfer legs and same-transaction cohorts,
    ``transfer_campaigns`` by the transfers of all chains.
    """
    legs = clean.clean_legs(legs_of_chain(tables.legs, tables.leg_chain))
    transfers = clean.clean_ledger_transfers(ledger_transfers_of_chains(tables.transfers))
    quotes = clean.feed_quotes(tables.prices)
    transactions = clean.clean_transactions(_union(
        [curated_transactions_of_chain(t, chain) for chain, t in tables.transactions.items()]))
    reports = [
        ("activity_share", ledger.ledger_activity_share_legs(legs, leg_campaigns)),
        ("wallet_behavior", ledger.ledger_wallet_behavior_legs(legs, leg_campaigns)),
        ("token_retention", ledger.ledger_token_retention_legs(legs, leg_campaigns)),
        ("daily_price", ledger.ledger_daily_price_legs(legs, quotes, leg_campaigns)),
        ("activity_share", ledger.ledger_activity_share_transfers(transfers, transfer_campaigns)),
        ("wallet_behavior", ledger.ledger_wallet_behavior_transfers(transfers, transfer_campaigns)),
        ("token_retention", ledger.ledger_token_retention_transfers(transfers, transfer_campaigns)),
        ("daily_price", ledger.ledger_daily_price_transfers(transfers, quotes, transfer_campaigns)),
        ("gas_daily", ledger.ledger_gas_daily(transactions, leg_campaigns)),
        ("gas_daily", ledger.ledger_gas_daily(transactions, transfer_campaigns)),
    ]
    return _union([_series("ledger", name, report) for name, report in reports])


def write_series(series: DataFrame, path: str) -> DataFrame:
    """Write each series as one file of its own folder, in date order, and read all back.

    A series has a row per day and measure, so one task can sort it.
    """
    series.repartition(*SERIES).sortWithinPartitions(*SERIES, "position", "measure") \
        .write.partitionBy(*SERIES).parquet(path)
    return series.sparkSession.read.schema(series.schema).parquet(path).select(*series.columns)
