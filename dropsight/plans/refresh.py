"""Refresh of the dashboard tables: ingest everything, run every analysis, publish.

The run ingests the five provider files into clean partitioned tables,
validates the campaigns, runs the campaign analyses over the clean tables
(so scans prune by chain and day) and writes each result under its report
name inside a new run folder.  Only when every table is written does the
run publish itself by atomically replacing the ``CURRENT`` marker; readers
resolve tables through that marker, so a failed run leaves the previous
results in place and a rerun on the same input writes the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dropsight.campaigns import CampaignSet, load_campaign_set
from dropsight.plans import curated, ledger
from dropsight.sources import ingest
from dropsight.sources.readers import read_table
from dropsight.sources.storage import new_run_folder, read_marker, write_marker

CURRENT = "CURRENT"
# Reports are written in this order, so each series runs by date.
ORDER = ("campaign_id", "date", "price_date", "tx_date")
# What the wallet and token summaries need of a wallet's position.
POSITION_COLUMNS = ("campaign_id", "wallet", "received", "sent_capped", "is_sold", "is_kept")


@dataclass
class CleanTables:
    """Clean tables written by the ingest jobs."""

    transfers: DataFrame
    transactions: DataFrame
    ledger_transfers: DataFrame
    legs: DataFrame
    quotes: DataFrame

    @classmethod
    def ingest(cls, spark: SparkSession, source_root: str, folder: str,
               parallel: int = 4) -> "CleanTables":
        """Ingest the five provider files into ``folder``; independent jobs run concurrently."""
        paths = {name: f"{folder}/clean/{name}" for name in
                 ("transfers", "transactions", "ledger_transfers", "legs", "feed")}
        jobs = [
            (ingest.ingest_token_transfers, paths["transfers"]),
            (ingest.ingest_chain_transactions, paths["transactions"]),
            (ingest.ingest_multichain_transfers, paths["ledger_transfers"]),
            (ingest.ingest_transfer_legs, paths["legs"]),
            (ingest.ingest_token_prices, paths["feed"]),
        ]
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            for done in [pool.submit(job, spark, source_root, path) for job, path in jobs]:
                done.result()
        read = spark.read.parquet
        return cls(
            transfers=ingest.read_clean_transfers(spark, paths["transfers"]),
            transactions=read(paths["transactions"]),
            ledger_transfers=read(paths["ledger_transfers"]),
            legs=read(paths["legs"]),
            quotes=read(paths["feed"]).select("chain", "token", "minute", "price"),
        )


@dataclass
class Positions:
    """Claim recipients' classified positions, which two reports of each source summarise."""

    transfers: DataFrame
    legs: DataFrame
    ledger_transfers: DataFrame

    @classmethod
    def store(cls, t: CleanTables, c: CampaignSet, folder: str, parallel: int = 4) -> "Positions":
        """Compute the positions of each source once, into ``folder``."""
        def write(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
            name, df = item
            rows, path = df.select(*POSITION_COLUMNS), f"{folder}/positions/{name}"
            rows.write.option("compression", "zstd").parquet(path)
            return name, rows.sparkSession.read.schema(rows.schema).parquet(path)

        found = {
            "transfers": curated.curated_positions(t.transfers, c),
            "legs": ledger.ledger_leg_positions(t.legs, c),
            "ledger_transfers": ledger.ledger_transfer_positions(t.ledger_transfers, c),
        }
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return cls(**dict(pool.map(write, found.items())))


def campaign_reports(t: CleanTables, p: Positions, c: CampaignSet) -> dict[str, DataFrame]:
    """The campaign analyses of both providers, by report name."""
    return {
        "curated_activity_share": curated.curated_activity_share(t.transfers, t.transactions, c),
        "curated_wallet_behavior": curated.curated_wallet_behavior(t.transfers, c, p.transfers),
        "curated_token_retention": curated.curated_token_retention(t.transfers, c, p.transfers),
        "curated_daily_price": curated.curated_daily_price(t.transfers, c),
        "curated_gas_daily": curated.curated_gas_daily(t.transactions, c),
        "ledger_activity_share_legs": ledger.ledger_activity_share_legs(t.legs, c),
        "ledger_activity_share_transfers": ledger.ledger_activity_share_transfers(t.ledger_transfers, c),
        "ledger_wallet_behavior_legs": ledger.ledger_wallet_behavior_legs(t.legs, c, p.legs),
        "ledger_token_retention_legs": ledger.ledger_token_retention_legs(t.legs, c, p.legs),
        "ledger_wallet_behavior_transfers": ledger.ledger_wallet_behavior_transfers(
            t.ledger_transfers, c, p.ledger_transfers),
        "ledger_token_retention_transfers": ledger.ledger_token_retention_transfers(
            t.ledger_transfers, c, p.ledger_transfers),
        "ledger_daily_price_legs": ledger.ledger_daily_price_legs(t.legs, t.quotes, c),
        "ledger_daily_price_transfers": ledger.ledger_daily_price_transfers(t.ledger_transfers, t.quotes, c),
        "ledger_gas_daily": ledger.ledger_gas_daily(t.transactions, c),
    }


def refresh_airdrop_reports(spark: SparkSession, source_root: str, output_root: str,
                            parallel: int = 4) -> DataFrame:
    """Rebuild every campaign report and publish them together.

    Returns one row per written report: its name and row count.
    """
    campaigns = load_campaign_set(read_table(spark, source_root, "campaigns"))
    run = new_run_folder(spark, "runs", base=output_root)
    tables = CleanTables.ingest(spark, source_root, run, parallel)
    positions = Positions.store(tables, campaigns, run, parallel)

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = f"{run}/reports/{name}"
        # Reports are bounded by campaigns x days, so one file each suffices;
        # repartition (not coalesce) keeps the report's own last stage parallel
        # and shuffles only the finished rows into the single writer.
        df.repartition(1).sortWithinPartitions(*[c for c in ORDER if c in df.columns]) \
            .write.mode("error").parquet(path)
        return name, spark.read.parquet(path).count()

    # Independent report jobs are submitted together so Spark can overlap them.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(write, campaign_reports(tables, positions, campaigns).items()))
    write_marker(spark, f"{output_root.rstrip('/')}/{CURRENT}", run)
    return spark.createDataFrame(counts, "report string, row_count bigint")


def published_report(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A report of the currently published run."""
    run = read_marker(spark, f"{output_root.rstrip('/')}/{CURRENT}")
    if run is None:
        raise FileNotFoundError(f"no published run under {output_root}")
    return spark.read.parquet(f"{run.strip()}/reports/{name}")
