"""Cleaning of the provider tables into the canonical layouts.

Curated tables arrive in load order with late rows, reloads and verbatim
repeats; one current row per business key is chosen with a window
``row_number`` over the key (Spark inserts a partial per-key limit before
the shuffle, so repeats are dropped map-side).  Ledger tables only repeat
rows verbatim, which ``distinct`` removes.

Canonical layouts (all addresses and hashes lower-case ``0x`` text):

- transfers: chain, tx_hash, event_index, block_number, block_timestamp,
  block_date, contract_address, from_address, to_address, raw_amount,
  amount, amount_usd, inserted_timestamp
- ledger transfers: chain, tx_hash, event_index, block_number, block_time,
  block_date, contract_address, symbol, from_address, to_address, amount,
  amount_usd
- legs: chain, tx_hash, event_index, block_number, block_time, token,
  wallet, direction, raw_amount
- transactions: chain, tx_hash, block_number, block_timestamp, block_date,
  from_address, to_address, nonce, gas_used, gas_price,
  effective_gas_price, status, inserted_timestamp
- feed: chain, token, minute, price, symbol, decimals
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.functions.addresses import hex_text, lower_text

TRANSFER_KEY = ("chain", "tx_hash", "event_index")
TRANSACTION_KEY = ("chain", "tx_hash")

TRANSFER_COLUMNS = (
    "chain", "tx_hash", "event_index", "block_number", "block_timestamp", "block_date",
    "contract_address", "from_address", "to_address", "raw_amount", "amount", "amount_usd",
    "inserted_timestamp",
)
TRANSACTION_COLUMNS = (
    "chain", "tx_hash", "block_number", "block_timestamp", "block_date", "from_address",
    "to_address", "nonce", "gas_used", "gas_price", "effective_gas_price", "status",
    "inserted_timestamp",
)
LEDGER_TRANSFER_COLUMNS = (
    "chain", "tx_hash", "event_index", "block_number", "block_time", "block_date",
    "contract_address", "symbol", "from_address", "to_address", "amount", "amount_usd",
)
LEG_COLUMNS = (
    "chain", "tx_hash", "event_index", "block_number", "block_time", "token", "wallet",
    "direction", "raw_amount",
)
FEED_COLUMNS = ("chain", "token", "minute", "price", "symbol", "decimals")


def latest_per_key(df: DataFrame, key: tuple[str, ...], order: list) -> DataFrame:
    """Keep the first row per ``key`` under ``order`` (the latest load)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def normalize_transfers(raw: DataFrame) -> DataFrame:
    """Curated transfer rows in the canonical layout, before de-duplication."""
    return raw.select(
        "chain",
        lower_text("tx_hash").alias("tx_hash"),
        "event_index",
        "block_number",
        "block_timestamp",
        F.to_date("block_timestamp").alias("block_date"),
        lower_text("contract_address").alias("contract_address"),
        lower_text("from_address").alias("from_address"),
        lower_text("to_address").alias("to_address"),
        "raw_amount",
        "amount",
        "amount_usd",
        "inserted_timestamp",
    )


def transfer_version_order() -> list:
    """Latest load first; among equal loads the larger USD value (NULL lowest)."""
    return [F.col("inserted_timestamp").desc(), F.col("amount_usd").desc_nulls_last()]


def clean_transfers(raw: DataFrame, per_load_day: bool = False) -> DataFrame:
    """One row per (chain, tx_hash, event_index): the latest load wins.

    With ``per_load_day`` the rows of each UTC load day are cleaned apart
    from the others and carry it as ``load_day``.
    """
    rows, key = normalize_transfers(raw), TRANSFER_KEY
    if per_load_day:
        rows, key = rows.withColumn("load_day", F.to_date("inserted_timestamp")), ("load_day", *key)
    return latest_per_key(rows, key, transfer_version_order())


def normalize_transactions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "chain",
        lower_text("tx_hash").alias("tx_hash"),
        "block_number",
        "block_timestamp",
        F.to_date("block_timestamp").alias("block_date"),
        lower_text("from_address").alias("from_address"),
        lower_text("to_address").alias("to_address"),
        "nonce",
        "gas_used",
        "gas_price",
        "effective_gas_price",
        "status",
        "inserted_timestamp",
    )


def transaction_version_order() -> list:
    """Latest load first; among equal loads the larger paid price (NULL lowest)."""
    return [F.col("inserted_timestamp").desc(), F.col("effective_gas_price").desc_nulls_last(),
            F.col("gas_price").desc_nulls_last()]


def clean_transactions(raw: DataFrame) -> DataFrame:
    """One row per (chain, tx_hash): the latest load wins."""
    return latest_per_key(normalize_transactions(raw), TRANSACTION_KEY, transaction_version_order())


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments in the chain's own coin, one row per (chain, tx_hash, trace_index): the latest load wins."""
    rows = raw.select("chain", lower_text("tx_hash").alias("tx_hash"), "trace_index", "block_timestamp",
                      lower_text("from_address").alias("from_address"),
                      lower_text("to_address").alias("to_address"), "raw_amount", "inserted_timestamp")
    return latest_per_key(rows, ("chain", "tx_hash", "trace_index"),
                          [F.col("inserted_timestamp").desc(), F.col("raw_amount").desc_nulls_last()])


def clean_labels(raw: DataFrame) -> DataFrame:
    """(chain, address, category) of labelled addresses: the latest label, then the first by name."""
    rows = raw.select("chain", lower_text("address").alias("address"),
                      F.lower(F.trim("category")).alias("category"), "added_timestamp")
    return latest_per_key(rows, ("chain", "address"),
                          [F.col("added_timestamp").desc(), F.col("category").asc_nulls_last()]) \
        .drop("added_timestamp")


def clean_ledger_transfers(raw: DataFrame) -> DataFrame:
    """Multichain ledger rows, verbatim repeats once, hex text addresses."""
    return raw.distinct().select(
        F.col("blockchain").alias("chain"),
        hex_text("tx_hash").alias("tx_hash"),
        F.col("evt_index").alias("event_index"),
        "block_number",
        "block_time",
        "block_date",
        hex_text("contract_address").alias("contract_address"),
        "symbol",
        hex_text("from").alias("from_address"),
        hex_text("to").alias("to_address"),
        "amount",
        "amount_usd",
    )


def clean_legs(raw: DataFrame) -> DataFrame:
    """Leg ledger rows, verbatim repeats once, hex text addresses."""
    return raw.distinct().select(
        F.col("blockchain").alias("chain"),
        hex_text("evt_tx_hash").alias("tx_hash"),
        F.col("evt_index").alias("event_index"),
        F.col("evt_block_number").alias("block_number"),
        F.col("evt_block_time").alias("block_time"),
        hex_text("token_address").alias("token"),
        hex_text("wallet_address").alias("wallet"),
        F.col("transfer_type").alias("direction"),
        F.col("amount_raw").alias("raw_amount"),
    )


def clean_feed(raw: DataFrame) -> DataFrame:
    """Minute price feed, verbatim repeats once; conflicting quotes are kept."""
    return raw.distinct().select(
        F.col("blockchain").alias("chain"),
        hex_text("contract_address").alias("token"),
        "minute",
        "price",
        "symbol",
        "decimals",
    )


def feed_quotes(raw: DataFrame) -> DataFrame:
    """Every feed row (duplicates kept) keyed by chain, hex token and minute."""
    return raw.select(
        F.col("blockchain").alias("chain"),
        hex_text("contract_address").alias("token"),
        "minute",
        "price",
    )


def transfers_to_legs(transfers: DataFrame) -> DataFrame:
    """Send and receive legs of clean curated transfers.

    Each transfer gives a send leg (wallet = sender, amount negated) and a
    receive leg (wallet = receiver, amount as is; NULL receiver stays NULL),
    so the amounts of one transfer sum to zero.
    """
    legs = F.array(
        F.struct(F.lit("send").alias("direction"), F.col("from_address").alias("wallet"),
                 (-F.col("raw_amount")).alias("raw_amount")),
        F.struct(F.lit("receive").alias("direction"), F.col("to_address").alias("wallet"),
                 F.col("raw_amount").alias("raw_amount")),
    )
    return transfers.select(
        "chain", "tx_hash", "event_index", F.col("block_timestamp").alias("block_time"),
        F.col("contract_address").alias("token"), F.inline(legs),
    ).select("chain", "tx_hash", "event_index", "block_time", "token", "wallet", "direction",
             "raw_amount")
