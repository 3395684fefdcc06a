"""Daily upkeep of the curated reports from stored clean tables.

:func:`update_stored_reports` adds newly loaded rows to the stored clean
transfers and transactions, brings the reports up to date from those tables
and returns what changed.  Reports by day are computed again only for the days
whose stored rows changed; the two reports over whole campaigns are computed
anew from the stored tables, which prune to the campaign periods.

The reports of a run go to a folder of their own and are published together by
one marker, which also records the table versions they were made from.  A run
stopped at any point leaves the earlier reports in place, and the next one
finds the days that the stopped run had yet to report.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.plans import curated
from dropsight.sources import clean
from dropsight.sources.ingest import (
    merge_transaction_updates,
    merge_transfer_updates,
    read_clean_transfers,
)
from dropsight.sources.published import (
    changed_names,
    partition_rows,
    partition_versions,
    read_published,
)
from dropsight.sources.schemas import CLEAN_TRANSFERS
from dropsight.sources.storage import new_run_folder, read_marker, write_marker

CURRENT = "CURRENT"
# Reports with one row per campaign and day, and the column that holds the day.
DAY_COLUMNS = {"curated_activity_share": "date", "curated_daily_price": "price_date",
               "curated_gas_daily": "tx_date"}
CHANGES = "report string, campaign_id string, day date, change string"


def _campaign_digest(campaigns: CampaignSet) -> str:
    """Changes when any campaign parameter does (the table is small by validation)."""
    rows = F.sort_array(F.collect_list(F.to_json(F.struct(*campaigns.frame.columns))))
    return campaigns.frame.agg(F.sha2(F.to_json(rows), 256)).collect()[0][0]


def _differs(name: str, dtype: str) -> Column:
    """Whether a column differs between the rows ``a`` and ``b``; doubles by over 1e-9 relative."""
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    if dtype != "double":
        return ~a.eqNullSafe(b)
    apart = F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * 1e-9
    return F.coalesce(apart, a.isNull() != b.isNull())


def report_changes(report: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a report that were added, removed or changed, by campaign and day."""
    day = DAY_COLUMNS.get(report)
    keys = ["campaign_id"] + ([day] if day else [])
    same = reduce(Column.__and__, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys])
    values = [_differs(name, dtype) for name, dtype in after.dtypes if name not in keys]
    change = (F.when(F.col("a.campaign_id").isNull(), "added")
              .when(F.col("b.campaign_id").isNull(), "removed")
              .when(reduce(Column.__or__, values), "changed"))
    joined = before.alias("a").join(after.alias("b"), same, "full")
    return joined.select(
        F.lit(report).alias("report"), F.coalesce("a.campaign_id", "b.campaign_id").alias("campaign_id"),
        (F.coalesce(f"a.{day}", f"b.{day}") if day else F.lit(None)).cast("date").alias("day"),
        change.alias("change")).filter(F.col("change").isNotNull())


def update_stored_reports(spark: SparkSession, folder: str, campaigns: CampaignSet,
                          new_transfers: DataFrame, new_transactions: DataFrame) -> DataFrame:
    """Add newly loaded raw rows to the tables in ``folder`` and update its reports.

    Returns one row per altered report row: report, campaign_id, day (NULL in
    reports over whole campaigns) and change (added, removed or changed).
    The first run adds every row; a run without anything new returns none.
    Changed campaign parameters count as a change of all days.
    """
    transfers_path, transactions_path = f"{folder}/transfers", f"{folder}/transactions"
    merge_transfer_updates(spark, transfers_path, new_transfers)
    merge_transaction_updates(spark, transactions_path, new_transactions)

    marker = f"{folder}/reports/{CURRENT}"
    last = json.loads(read_marker(spark, marker) or "{}")
    digest = _campaign_digest(campaigns)
    known = last if last.get("campaigns") == digest else {}
    versions = {"transfers": partition_versions(spark, transfers_path),
                "transactions": partition_versions(spark, transactions_path)}
    changed = {name: changed_names(now, known.get(name, {})) for name, now in versions.items()}
    stale = changed["transfers"] | changed["transactions"]
    if known and not stale:
        return spark.createDataFrame([], CHANGES)

    # Reports by day read only the changed days; an activity share needs both tables of a day.
    transaction_schema = clean.clean_transactions(new_transactions).schema
    day_transfers = read_published(spark, transfers_path, CLEAN_TRANSFERS, only=stale)
    day_transactions = read_published(spark, transactions_path, transaction_schema, only=stale)
    transfers = read_clean_transfers(spark, transfers_path)
    fresh = {
        "curated_activity_share": curated.curated_activity_share(day_transfers, day_transactions, campaigns),
        "curated_daily_price": curated.curated_daily_price(day_transfers, campaigns),
        "curated_gas_daily": curated.curated_gas_daily(day_transactions, campaigns),
        "curated_wallet_behavior": curated.curated_wallet_behavior(transfers, campaigns),
        "curated_token_retention": curated.curated_token_retention(transfers, campaigns),
    }
    days = partition_rows(spark, stale, "chain string, _day date") \
        .join(F.broadcast(campaigns.frame.select("campaign_id", "chain")), "chain").drop("chain")

    run = new_run_folder(spark, "runs", base=f"{folder}/reports")
    changes = []
    for name, rows in fresh.items():
        before = spark.read.parquet(f"{last['run']}/{name}") if last else rows.limit(0)
        if name in DAY_COLUMNS and known:
            day = DAY_COLUMNS[name]
            kept = before.join(days.withColumnRenamed("_day", day), ["campaign_id", day], "left_anti")
            rows = rows.unionByName(kept)
        # At most one row per campaign and day, so one file in date order.
        order = ["campaign_id"] + ([DAY_COLUMNS[name]] if name in DAY_COLUMNS else [])
        rows.repartition(1).sortWithinPartitions(*order).write.parquet(f"{run}/{name}")
        changes.append(report_changes(name, before, spark.read.parquet(f"{run}/{name}")))
    write_marker(spark, marker, json.dumps({"run": run, "campaigns": digest} | versions))
    return reduce(DataFrame.unionByName, changes)


def stored_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A report as the last finished update left it."""
    text = read_marker(spark, f"{folder}/reports/{CURRENT}")
    if text is None:
        raise FileNotFoundError(f"no stored reports under {folder}")
    return spark.read.parquet(f"{json.loads(text)['run']}/{name}")
