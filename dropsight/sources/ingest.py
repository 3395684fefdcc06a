"""Ingest jobs: provider files into clean, partitioned tables.

Each job reads a provider file under its declared schema, cleans it (see
:mod:`dropsight.sources.clean`) and writes a Parquet table partitioned by
chain and day.  Rows are spread with a ``rebalance`` hint on the partition
columns, so each day's rows go to a few writers (few files per partition)
while adaptive execution splits a hot day, such as a claim day, over
several tasks.

:func:`merge_transfer_updates` upserts a batch of newly loaded transfers
into a stored table and rewrites only the partitions the batch touches;
:func:`resume_transfer_ingest` takes the file in load-day batches, each
written aside and then recorded, so a stopped job resumes where it left off;
small load days share one pass over the file.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropsight.sources import clean
from dropsight.sources.published import is_published, read_published, replace_partitions
from dropsight.sources.readers import read_table
from dropsight.sources.schemas import CLEAN_TRANSFERS
from dropsight.sources.storage import (
    ensure_checkpoint_dir,
    list_names,
    path_exists,
    read_marker,
    write_marker,
)

log = logging.getLogger(__name__)

PARTITIONS = ("chain", "block_date")
# Rows of a load day that one task can clean; a larger day is written on its own by many tasks.
SMALL_DAY_ROWS = 250_000
# Small load days are written together up to this many rows, which a stopped job repeats at most.
ROWS_PER_WRITE = 10_000_000


def write_partitioned(df: DataFrame, path: str, partitions=PARTITIONS, mode: str = "error") -> None:
    """Write ``df`` as Parquet partitioned by ``partitions`` (rebalanced on them first)."""
    (df.hint("rebalance", *partitions).write.mode(mode).partitionBy(*partitions)
     .option("compression", "zstd").parquet(path))


@dataclass(frozen=True)
class LoadCounts:
    """Rows read, rows written, verbatim repeats and superseded versions."""

    rows_in: int
    rows_out: int
    repeated: int
    superseded: int


def ingest_token_transfers(spark: SparkSession, source_root: str, target: str) -> LoadCounts:
    """Clean curated transfers: one row per (chain, tx_hash, event_index), latest load wins.

    Writes ``target`` partitioned by chain and block_date and returns the
    counts of verbatim repeats and superseded versions that were dropped.
    """
    raw = read_table(spark, source_root, "token_transfers")
    write_partitioned(clean.clean_transfers(raw), target)
    normalized = clean.normalize_transfers(raw)
    versions = normalized.groupBy(*normalized.columns).agg(F.count(F.lit(1)).alias("_copies"))
    row = versions.agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct")).collect()[0]
    rows_in = int(row["rows"] or 0)
    distinct = int(row["distinct"] or 0)
    rows_out = spark.read.parquet(target).count()
    counts = LoadCounts(rows_in, rows_out, rows_in - distinct, distinct - rows_out)
    log.info("token_transfers: %s", counts)
    return counts


def ingest_chain_transactions(spark: SparkSession, source_root: str, target: str) -> None:
    """Clean curated transactions: one row per (chain, tx_hash), latest load wins."""
    raw = read_table(spark, source_root, "chain_transactions")
    write_partitioned(clean.clean_transactions(raw), target)


def ingest_multichain_transfers(spark: SparkSession, source_root: str, target: str) -> None:
    """Multichain ledger with hex text addresses and verbatim repeats removed."""
    raw = read_table(spark, source_root, "multichain_transfers")
    write_partitioned(clean.clean_ledger_transfers(raw), target)


def ingest_transfer_legs(spark: SparkSession, source_root: str, target: str) -> None:
    """Leg ledger with hex text addresses and verbatim repeats removed."""
    raw = read_table(spark, source_root, "transfer_legs")
    legs = clean.clean_legs(raw).withColumn("block_date", F.to_date("block_time"))
    write_partitioned(legs, target)


def ingest_token_prices(spark: SparkSession, source_root: str, target: str) -> None:
    """Minute feed keyed by chain, hex token and minute; conflicting quotes kept."""
    raw = read_table(spark, source_root, "token_prices")
    write_partitioned(clean.clean_feed(raw), target, partitions=("chain",))


def read_clean_transfers(spark: SparkSession, path: str) -> DataFrame:
    """A stored clean transfer table, in the canonical column order."""
    return read_stored(spark, path, CLEAN_TRANSFERS)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, whether an ingest job wrote it or upserts keep it up to date."""
    if is_published(spark, path) or not path_exists(spark, path):
        return read_published(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def upsert_latest(spark: SparkSession, table: str, fresh: DataFrame, key: tuple[str, ...],
                  order: list, partitions: tuple[str, ...] = PARTITIONS) -> None:
    """Upsert clean rows into the partitioned table at ``table``, latest version per key.

    Only partitions that receive a row, or hold a row it replaces, are
    written again, aside, and then published together (see
    :mod:`dropsight.sources.published`); of the others only the key columns
    are read.  A stop at any point leaves the table as it was, and replaying
    the same rows changes nothing.  A table that an ingest job wrote is
    copied once, by the first upsert.
    """
    ensure_checkpoint_dir(spark)
    if not is_published(spark, table):
        if not path_exists(spark, table):
            replace_partitions(spark, table, fresh, partitions)
            return
        replace_partitions(spark, table, read_stored(spark, table, fresh.schema), partitions)
    # The batch is cleaned once; the partition list and the merge both read it.
    fresh = fresh.checkpoint(eager=True)
    base = read_published(spark, table, fresh.schema)
    keys = fresh.select(*key).distinct()
    replaced = base.select(*dict.fromkeys((*key, *partitions))).join(keys, list(key), "left_semi")
    affected = fresh.select(*partitions).unionByName(replaced.select(*partitions)).distinct() \
        .checkpoint(eager=True)
    current = base.join(F.broadcast(affected), list(partitions), "left_semi").select(*fresh.columns)
    merged = clean.latest_per_key(current.unionByName(fresh), key, order)
    replace_partitions(spark, table, merged, partitions, stale=affected)


def merge_transfer_updates(spark: SparkSession, table: str, updates: DataFrame) -> None:
    """Upsert raw curated transfer rows into the clean transfer table at ``table``.

    New keys are inserted and a stored row is replaced when the update was
    loaded later (ties: larger amount_usd); older or equal updates and
    verbatim repeats change nothing.  Only the affected (chain, block_date)
    partitions are written again.
    """
    fresh = clean.clean_transfers(updates).select(*CLEAN_TRANSFERS.fieldNames())
    upsert_latest(spark, table, fresh, clean.TRANSFER_KEY, clean.transfer_version_order())


def merge_transaction_updates(spark: SparkSession, table: str, updates: DataFrame) -> None:
    """Upsert raw curated transaction rows into the clean transaction table at ``table``."""
    fresh = clean.clean_transactions(updates)
    upsert_latest(spark, table, fresh, clean.TRANSACTION_KEY, clean.transaction_version_order())


def load_days(raw: DataFrame) -> DataFrame:
    """Distinct UTC load days of a raw file with their numbers of rows, one row each."""
    return raw.groupBy(F.to_date("inserted_timestamp").alias("load_day")).agg(
        F.count(F.lit(1)).alias("row_count"))


def days_per_write(days: list[Row]) -> list[list[date]]:
    """Load days in order, split into runs that are written together; a large day stands alone."""
    runs, size = [], ROWS_PER_WRITE
    for day in days:
        rows = day["row_count"] if day["row_count"] <= SMALL_DAY_ROWS else ROWS_PER_WRITE
        if size + rows > ROWS_PER_WRITE:
            runs.append([])
            size = 0
        runs[-1].append(day["load_day"])
        size += rows
    return runs


def resume_transfer_ingest(spark: SparkSession, source_root: str, table: str,
                           progress: str, max_batches: int | None = None) -> list[str]:
    """Ingest the curated transfer file in load-day batches, resumably.

    Each load day is cleaned and written to a folder of its own under
    ``table``; then the marker ``<progress>/<day>`` records that folder.
    Consecutive small days are read and written in one job, so a backlog of
    them does not read the file once a day.  A restart continues after the
    latest marker.  Days stopped before their marker are written again to
    another folder, and the unfinished ones are never read, so a stop at any
    point loses and doubles nothing.  :func:`resumed_transfers` merges the
    recorded days.  ``max_batches`` stops after that many load days (a
    planned stop).  Returns the days processed in this call.
    """
    raw = read_table(spark, source_root, "token_transfers")
    done = [d for d in list_names(spark, progress) if not d.startswith(".")]
    last = max(done) if done else None
    # The batch schedule: one entry per load day (bounded by the calendar).
    days = load_days(raw).orderBy("load_day").collect()
    if days and days[0]["load_day"] is None:
        raise ValueError("token_transfers has rows without a load time (inserted_timestamp)")
    pending = [d for d in days if last is None or str(d["load_day"]) > last][:max_batches]
    for run in days_per_write(pending):
        # A range on the load time itself skips the other days' row groups.
        loaded = F.col("inserted_timestamp")
        batch = raw.filter((loaded >= F.lit(run[0]).cast("timestamp"))
                           & (loaded < F.lit(run[-1] + timedelta(days=1)).cast("timestamp")))
        if len(run) > 1:
            # One task per day cleans it and writes its file without another shuffle.
            batch = batch.repartition(F.to_date("inserted_timestamp"))
        folder = f"{run[0]}-{uuid.uuid4().hex[:8]}"
        clean.clean_transfers(batch, per_load_day=True).select("load_day", *CLEAN_TRANSFERS.fieldNames()) \
            .write.partitionBy("load_day").option("compression", "zstd").parquet(f"{table.rstrip('/')}/{folder}")
        for day in run:
            write_marker(spark, f"{progress.rstrip('/')}/{day}", f"{folder}/load_day={day}")
    return [str(day["load_day"]) for day in pending]


def resumed_transfers(spark: SparkSession, table: str, progress: str) -> DataFrame:
    """The recorded load days as one clean table: latest load per transfer."""
    folders = [read_marker(spark, f"{progress.rstrip('/')}/{day}")
               for day in list_names(spark, progress) if not day.startswith(".")]
    if not folders:
        return spark.createDataFrame([], CLEAN_TRANSFERS)
    stored = spark.read.schema(CLEAN_TRANSFERS).parquet(
        *[f"{table.rstrip('/')}/{folder.strip()}" for folder in folders])
    return clean.latest_per_key(stored, clean.TRANSFER_KEY, clean.transfer_version_order())
