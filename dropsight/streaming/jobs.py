"""Structured Streaming jobs over the provider files as they load.

Every job reads its provider file as a file stream under the declared
schema and handles each micro-batch with ``foreachBatch``:

1. the batch is upserted into a durable state table (latest version per
   business key, so reloads replace earlier rows and repeats are no-ops);
2. the output rows of the state partitions that changed since the output was
   last made are recomputed and published in one step.

Both steps are idempotent and replace partitions all or none, so a batch
replayed after a failure or restart (Spark's checkpoint records which batches
committed) leaves the same tables, wherever the first try stopped; no row is ever dropped for arriving late, because the state keeps
every key.  State, output and the stream checkpoint live under one folder
the caller names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import at_least_share, at_most_share
from dropsight.operators.sequence import with_previous
from dropsight.sources import clean
from dropsight.sources.ingest import (
    merge_transaction_updates,
    merge_transfer_updates,
    read_clean_transfers,
    upsert_latest,
)
from dropsight.sources.published import (
    changed_partitions,
    partition_versions,
    read_published,
    replace_partitions,
)
from dropsight.sources.schemas import (
    CHAIN_TRANSACTIONS,
    GAS_WINDOWS,
    HOURLY_CLAIMS,
    PRICE_JUMPS,
    TOKEN_PRICES,
    TOKEN_TRANSFERS,
    WALLET_POSITIONS,
)
from dropsight.sources.storage import ensure_checkpoint_dir

BASE = "decimal(38,0)"
DAYS = "chain string, block_date date"


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` (a folder or glob), oldest first.

    A batch takes all files that have arrived, or at most ``max_files``.  Each
    batch rewrites the stored partitions it touches, so a backlog costs one
    rewrite when it is taken whole, and one for every few files otherwise.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Transfers -------------------------------------------------------------------

def stream_transfer_ingest(spark: SparkSession, source: str, folder: str,
                           max_files: int | None = None) -> DataFrame:
    """Keep one current row per transfer while the curated file streams in."""
    ensure_checkpoint_dir(spark)
    table = f"{folder}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_transfer_updates(spark, table, batch)

    run_available(file_stream(spark, source, TOKEN_TRANSFERS, max_files), handle, f"{folder}/checkpoint")
    return read_clean_transfers(spark, table)


def _campaign_rows(batch: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Raw rows of the batch that carry a campaign token on its chain."""
    pairs = campaigns.frame.select("chain", F.col("token").alias("_token")).distinct()
    return batch.join(F.broadcast(pairs), (batch["chain"] == pairs["chain"])
                      & (F.lower(batch["contract_address"]) == pairs["_token"]), "left_semi")


def stream_hourly_claims(spark: SparkSession, source: str, campaigns: CampaignSet,
                         folder: str, max_files: int | None = None) -> DataFrame:
    """Per campaign and hour, claim count and amount, updated as transfers stream in."""
    ensure_checkpoint_dir(spark)
    state, out = f"{folder}/state", f"{folder}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_transfer_updates(spark, state, _campaign_rows(batch, campaigns))
        # Days the batch wrote to or moved a reloaded transfer away from.
        days = changed_partitions(spark, state, out, DAYS)
        current = read_clean_transfers(spark, state).join(days, ["chain", "block_date"], "left_semi")
        tagged = current.join(campaigns.dimension.withColumnRenamed("chain", "_cc"),
                              (F.col("chain") == F.col("_cc"))
                              & (F.col("contract_address") == F.col("token")))
        claims = tagged.filter((F.col("from_address") == F.col("distributor"))
                               & F.col("block_timestamp").between(F.col("claim_start"),
                                                                  F.col("claim_end")))
        hourly = claims.groupBy("campaign_id", "chain", "block_date",
                                F.date_trunc("hour", "block_timestamp").alias("hour")).agg(
            F.count(F.lit(1)).alias("claims"), F.sum("raw_amount").cast(BASE).alias("raw_claimed"))
        replace_partitions(spark, out, hourly, ("chain", "block_date"), stale=days,
                           source=partition_versions(spark, state))

    run_available(file_stream(spark, source, TOKEN_TRANSFERS, max_files), handle, f"{folder}/checkpoint")
    return read_published(spark, out, HOURLY_CLAIMS).select("campaign_id", "hour", "claims", "raw_claimed")


def position_entries(transfers: DataFrame, campaigns: CampaignSet, buckets: int) -> DataFrame:
    """Claim and send entries of clean transfers, keyed by transfer, role and wallet bucket.

    Every transfer of a campaign token gives both entries.  One whose role
    does not apply adds nothing, but takes the place of an earlier version of
    the transfer for which it did.
    """
    dim = campaigns.dimension.withColumnRenamed("chain", "_cc")
    rows = transfers.join(dim, (F.col("chain") == F.col("_cc"))
                          & (F.col("contract_address") == F.col("token")))
    ts = F.col("block_timestamp")
    no = F.lit(False)
    is_claim = F.coalesce((F.col("from_address") == F.col("distributor")) & ts.between(
        F.col("claim_start"), F.col("claim_end")) & F.col("to_address").isNotNull(), no)
    is_send = F.coalesce(ts.between(F.col("observe_start"), F.col("observe_end")), no)
    zero = F.lit(0).cast(BASE)
    entries = F.array(
        F.struct(F.lit("claim").alias("role"), F.col("to_address").alias("wallet"),
                 is_claim.alias("is_claim"),
                 F.when(is_claim, F.col("raw_amount")).otherwise(zero).alias("claimed"),
                 zero.alias("sent")),
        F.struct(F.lit("send").alias("role"), F.col("from_address").alias("wallet"),
                 no.alias("is_claim"), zero.alias("claimed"),
                 F.when(is_send, F.col("raw_amount")).otherwise(zero).alias("sent")))
    out = rows.select("campaign_id", "chain", "tx_hash", "event_index", "inserted_timestamp",
                      "amount_usd", F.inline(entries))
    return out.withColumn("bucket", F.pmod(F.xxhash64("wallet"), F.lit(buckets)).cast("int"))


ENTRY_KEY = ("campaign_id", "chain", "tx_hash", "event_index", "role")


def stream_wallet_positions(spark: SparkSession, source: str, campaigns: CampaignSet,
                            folder: str, buckets: int = 64,
                            max_files: int | None = None) -> DataFrame:
    """Per campaign and recipient: received and sent on, maintained incrementally.

    Each batch's transfers become claim and send entries keyed by transfer
    and role and stored by (campaign, wallet bucket); only the buckets a batch
    touches are merged and re-aggregated, so the work per batch follows the
    batch, not the history.  A send that arrives before the wallet's claim
    waits in its bucket and counts once the claim arrives.
    """
    ensure_checkpoint_dir(spark)
    entries_path, out = f"{folder}/entries", f"{folder}/positions"
    parts = ("campaign_id", "bucket")
    order = [F.col("inserted_timestamp").desc(), F.col("amount_usd").desc_nulls_last()]
    dim = campaigns.dimension.select("campaign_id", "sold_at", "kept_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = position_entries(clean.clean_transfers(_campaign_rows(batch, campaigns)),
                                 campaigns, buckets)
        upsert_latest(spark, entries_path, fresh, ENTRY_KEY, order, parts)
        # Buckets the batch wrote to or moved a reloaded entry away from.
        touched = changed_partitions(spark, entries_path, out, "campaign_id string, bucket int")
        entries = read_published(spark, entries_path, fresh.schema).join(touched, list(parts), "left_semi")
        pos = entries.groupBy("campaign_id", "bucket", "wallet").agg(
            F.sum("claimed").cast(BASE).alias("received"), F.sum("sent").cast(BASE).alias("sent"),
            F.count_if("is_claim").alias("_claims"))
        pos = pos.filter(F.col("_claims") > 0).join(dim, "campaign_id").select(
            "campaign_id", "bucket", "wallet", "received", "sent",
            F.least("sent", "received").alias("sent_capped"),
            at_least_share("sent", "received", "sold_at").alias("is_sold"),
            at_most_share("sent", "received", "kept_at").alias("is_kept"))
        replace_partitions(spark, out, pos, parts, stale=touched,
                           source=partition_versions(spark, entries_path))

    run_available(file_stream(spark, source, TOKEN_TRANSFERS, max_files), handle, f"{folder}/checkpoint")
    return read_published(spark, out, WALLET_POSITIONS).drop("bucket")


# Transactions ------------------------------------------------------------------

def stream_gas_windows(spark: SparkSession, source: str, folder: str,
                       minutes: int = 10, max_files: int | None = None) -> DataFrame:
    """Per chain and aligned window of block time: transactions, fees paid and signers."""
    ensure_checkpoint_dir(spark)
    state, out = f"{folder}/state", f"{folder}/windows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_transaction_updates(spark, state, batch)
        # Days the batch wrote to or moved a reloaded transaction away from.
        days = changed_partitions(spark, state, out, DAYS)
        current = read_published(spark, state, clean.clean_transactions(batch).schema) \
            .join(days, ["chain", "block_date"], "left_semi")
        win = F.window("block_timestamp", f"{minutes} minutes")
        agg = current.groupBy("chain", "block_date", win.alias("w")).agg(
            F.count(F.lit(1)).alias("tx_count"),
            (F.sum(F.col("gas_used").cast("decimal(20,0)") * F.col("effective_gas_price"))
             .cast("double") / F.lit(1e18)).alias("fee_eth"),
            F.count_distinct("from_address").alias("signers"))
        windows = agg.select("chain", "block_date", F.col("w.start").alias("window_start"),
                             F.col("w.end").alias("window_end"), "tx_count", "fee_eth", "signers")
        replace_partitions(spark, out, windows, ("chain", "block_date"), stale=days,
                           source=partition_versions(spark, state))

    run_available(file_stream(spark, source, CHAIN_TRANSACTIONS, max_files), handle, f"{folder}/checkpoint")
    return read_published(spark, out, GAS_WINDOWS).drop("block_date")


# Price feed --------------------------------------------------------------------

def price_jumps(quotes: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Quoted minutes whose mean price moved by ``threshold`` or more from the previous one."""
    per_minute = quotes.groupBy("chain", "token", "minute").agg(F.avg("price").alias("price"))
    prev = with_previous(per_minute, ["chain", "token"], "minute", ["price"])
    change = F.try_divide("price", "prev_price") - 1
    return prev.filter(F.col("prev_minute").isNotNull() & (F.abs(change) >= threshold)).select(
        "chain", "token", "minute", "prev_minute", "prev_price", "price", change.alias("change"))


def stream_price_jumps(spark: SparkSession, source: str, folder: str,
                       threshold: float = 0.2, max_files: int | None = None) -> DataFrame:
    """Alerts on feed minutes whose price jumps from the previous quoted minute.

    Each batch's quotes are stored under their batch id, partitioned by day,
    beside a small index of the (chain, token, day) triples it holds (a
    replay rewrites the same folders).  The alerts of the tokens the batch
    touched are recomputed from the batch's first day on: the previous quote
    of that day's first minute lies on the token's last indexed day before
    it, so only quotes from that day on are read, and the output partitions
    are (chain, token, day), so other tokens' alerts are never rewritten.
    """
    ensure_checkpoint_dir(spark)
    store, index, out = f"{folder}/quotes", f"{folder}/days", f"{folder}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        quotes = clean.feed_quotes(batch).withColumn("day", F.to_date("minute"))
        quotes.hint("rebalance", "day").write.mode("overwrite").partitionBy("day") \
            .parquet(f"{store}/batch={batch_id}")
        quotes.select("chain", "token", "day").distinct() \
            .write.mode("overwrite").parquet(f"{index}/batch={batch_id}")
        first_day = quotes.groupBy("chain", "token").agg(F.min("day").alias("_from"))
        earlier = spark.read.parquet(index).drop("batch").join(first_day, ["chain", "token"]) \
            .filter(F.col("day") < F.col("_from")).groupBy("chain", "token") \
            .agg(F.max("day").alias("_seed"))
        bounds = first_day.join(earlier, ["chain", "token"], "left").select(
            "chain", "token", "_from", F.coalesce("_seed", "_from").alias("_read_from"))
        lowest = bounds.agg(F.min("_read_from")).collect()[0][0]
        if lowest is None:
            return
        # The literal bound prunes day partitions; the join keeps each token's own bound.
        history = spark.read.parquet(store).filter(F.col("day") >= F.lit(lowest)) \
            .join(bounds, ["chain", "token"]).filter(F.col("day") >= F.col("_read_from"))
        alerts = price_jumps(history, threshold).withColumn("day", F.to_date("minute")) \
            .join(bounds.select("chain", "token", "_from"), ["chain", "token"]) \
            .filter(F.col("day") >= F.col("_from")).drop("_from")
        # Every recomputed quote day is replaced, also one whose alerts a late
        # quote removed.
        days = history.filter(F.col("day") >= F.col("_from")).select("chain", "token", "day") \
            .distinct()
        replace_partitions(spark, out, alerts, ("chain", "token", "day"), stale=days)

    run_available(file_stream(spark, source, TOKEN_PRICES, max_files), handle, f"{folder}/checkpoint")
    return read_published(spark, out, PRICE_JUMPS).drop("day")
