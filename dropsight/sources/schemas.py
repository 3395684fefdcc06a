"""Declared schemas of the provider tables and of the clean tables.

Readers always pass these schemas, so a file with a drifted or missing
column fails or reads NULL instead of silently changing types, and Spark
skips schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 0)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Curated provider: one row per token transfer, hex text addresses.
TOKEN_TRANSFERS = _schema(
    ("tx_hash", StringType()),
    ("chain", StringType()),
    ("block_number", LongType()),
    ("block_timestamp", TimestampType()),
    ("event_index", IntegerType()),
    ("contract_address", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("raw_amount", AMOUNT),
    ("amount", DoubleType()),
    ("amount_usd", DoubleType()),
    ("inserted_timestamp", TimestampType()),
)

# Ledger provider: all chains, byte addresses, scaled amounts.
MULTICHAIN_TRANSFERS = _schema(
    ("blockchain", StringType()),
    ("block_time", TimestampType()),
    ("block_date", DateType()),
    ("block_number", LongType()),
    ("tx_hash", BinaryType()),
    ("evt_index", LongType()),
    ("contract_address", BinaryType()),
    ("symbol", StringType()),
    ("from", BinaryType()),
    ("to", BinaryType()),
    ("amount", DoubleType()),
    ("amount_usd", DoubleType()),
)

# Ledger provider: two legs per transfer, signed base-unit amounts.
TRANSFER_LEGS = _schema(
    ("evt_tx_hash", BinaryType()),
    ("blockchain", StringType()),
    ("evt_block_time", TimestampType()),
    ("evt_block_number", LongType()),
    ("evt_index", LongType()),
    ("token_address", BinaryType()),
    ("wallet_address", BinaryType()),
    ("transfer_type", StringType()),
    ("amount_raw", AMOUNT),
)

# Curated provider: one row per transaction.
CHAIN_TRANSACTIONS = _schema(
    ("tx_hash", StringType()),
    ("chain", StringType()),
    ("block_number", LongType()),
    ("block_timestamp", TimestampType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("nonce", LongType()),
    ("gas_used", LongType()),
    ("gas_price", AMOUNT),
    ("effective_gas_price", AMOUNT),
    ("status", StringType()),
    ("inserted_timestamp", TimestampType()),
)

# Minute price feed.
TOKEN_PRICES = _schema(
    ("blockchain", StringType()),
    ("contract_address", BinaryType()),
    ("minute", TimestampType()),
    ("price", DoubleType()),
    ("symbol", StringType()),
    ("decimals", IntegerType()),
)

# Campaign parameters, periods as text.
CAMPAIGNS = _schema(
    ("campaign_id", StringType()),
    ("chain", StringType()),
    ("token_address", StringType()),
    ("distributor_address", StringType()),
    ("decimals", IntegerType()),
    ("claim_start", StringType()),
    ("claim_end", StringType()),
    ("observe_start", StringType()),
    ("observe_end", StringType()),
    ("activity_start", StringType()),
    ("activity_end", StringType()),
    ("price_start", StringType()),
    ("price_end", StringType()),
    ("feed_start", StringType()),
    ("feed_end", StringType()),
    ("gas_start", StringType()),
    ("gas_end", StringType()),
    ("sold_at", DoubleType()),
    ("kept_at", DoubleType()),
)

# Curated provider: payments in a chain's own coin.
NATIVE_TRANSFERS = _schema(
    ("tx_hash", StringType()),
    ("chain", StringType()),
    ("block_number", LongType()),
    ("block_timestamp", TimestampType()),
    ("trace_index", LongType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("raw_amount", AMOUNT),
    ("inserted_timestamp", TimestampType()),
)

# Who runs well-known addresses.
ADDRESS_LABELS = _schema(
    ("address", StringType()),
    ("chain", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("source", StringType()),
    ("added_timestamp", TimestampType()),
)

# Outputs that the streaming jobs keep up to date.
HOURLY_CLAIMS = _schema(
    ("chain", StringType()),
    ("block_date", DateType()),
    ("campaign_id", StringType()),
    ("hour", TimestampType()),
    ("claims", LongType()),
    ("raw_claimed", AMOUNT),
)
WALLET_POSITIONS = _schema(
    ("campaign_id", StringType()),
    ("bucket", IntegerType()),
    ("wallet", StringType()),
    ("received", AMOUNT),
    ("sent", AMOUNT),
    ("sent_capped", AMOUNT),
    ("is_sold", BooleanType()),
    ("is_kept", BooleanType()),
)
GAS_WINDOWS = _schema(
    ("chain", StringType()),
    ("block_date", DateType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("tx_count", LongType()),
    ("fee_eth", DoubleType()),
    ("signers", LongType()),
)
PRICE_JUMPS = _schema(
    ("chain", StringType()),
    ("token", StringType()),
    ("day", DateType()),
    ("minute", TimestampType()),
    ("prev_minute", TimestampType()),
    ("prev_price", DoubleType()),
    ("price", DoubleType()),
    ("change", DoubleType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "token_transfers": TOKEN_TRANSFERS,
    "multichain_transfers": MULTICHAIN_TRANSFERS,
    "transfer_legs": TRANSFER_LEGS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "native_transfers": NATIVE_TRANSFERS,
    "address_labels": ADDRESS_LABELS,
    "token_prices": TOKEN_PRICES,
    "campaigns": CAMPAIGNS,
}

# Clean tables written by the ingest jobs.
CLEAN_TRANSFERS = _schema(
    ("chain", StringType()),
    ("tx_hash", StringType()),
    ("event_index", IntegerType()),
    ("block_number", LongType()),
    ("block_timestamp", TimestampType()),
    ("block_date", DateType()),
    ("contract_address", StringType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("raw_amount", AMOUNT),
    ("amount", DoubleType()),
    ("amount_usd", DoubleType()),
    ("inserted_timestamp", TimestampType()),
)

CLEAN_TRANSACTIONS = _schema(
    ("chain", StringType()),
    ("tx_hash", StringType()),
    ("block_number", LongType()),
    ("block_timestamp", TimestampType()),
    ("block_date", DateType()),
    ("from_address", StringType()),
    ("to_address", StringType()),
    ("nonce", LongType()),
    ("gas_used", LongType()),
    ("gas_price", AMOUNT),
    ("effective_gas_price", AMOUNT),
    ("status", StringType()),
    ("inserted_timestamp", TimestampType()),
)
