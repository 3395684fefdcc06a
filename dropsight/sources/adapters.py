"""Adapters from provider-native table shapes to the input layouts.

Providers split tables per chain (no chain column), name the paid gas price
differently, call the ledger's sender and receiver ``from`` and ``to``, or
store addresses as bytes.  These projections produce the layouts of
:mod:`dropsight.sources.schemas`, so every report runs unchanged.  They are
plain ``select``s: Spark prunes the unused provider columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.functions.addresses import hex_text
from dropsight.sources.schemas import (
    CHAIN_TRANSACTIONS,
    MULTICHAIN_TRANSFERS,
    TOKEN_TRANSFERS,
    TRANSFER_LEGS,
)

# Names under which providers publish the price actually paid per gas unit.
PAID_GAS_PRICE_NAMES = ("effective_gas_price", "gas_price_paid", "EFFECTIVE_GAS_PRICE")


def _text_address(df: DataFrame, name: str) -> Column:
    """An address column as text, whether the provider stores bytes or hex text."""
    field = df.schema[name]
    return hex_text(name) if field.dataType.typeName() == "binary" else F.lower(F.col(name))


def _column_or_null(df: DataFrame, name: str, dtype) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def _require(df: DataFrame, *names: str) -> None:
    """Without its key, all rows of a table would count as one and be dropped as repeats."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the provider table lacks key column(s) {', '.join(missing)}")


def curated_transfers_of_chain(df: DataFrame, chain: str) -> DataFrame:
    """A per-chain curated transfer table (block_timestamp, contract_address,
    from_address, to_address, raw_amount, ...) in the ``token_transfers`` layout.

    The key columns tx_hash and event_index are required."""
    _require(df, "tx_hash", "event_index")
    cols = []
    for field in TOKEN_TRANSFERS.fields:
        if field.name == "chain":
            cols.append(F.lit(chain).alias("chain"))
        elif field.name in ("contract_address", "from_address", "to_address") and field.name in df.columns:
            cols.append(_text_address(df, field.name).alias(field.name))
        else:
            cols.append(_column_or_null(df, field.name, field.dataType).alias(field.name))
    return df.select(*cols)


def curated_transactions_of_chain(df: DataFrame, chain: str,
                                  paid_price_col: str | None = None) -> DataFrame:
    """A per-chain transaction table in the ``chain_transactions`` layout.

    ``paid_price_col`` names the paid gas price column; by default the first
    of :data:`PAID_GAS_PRICE_NAMES` present is used.  Prices must be in wei.
    """
    _require(df, "tx_hash")
    paid = paid_price_col or next((n for n in PAID_GAS_PRICE_NAMES if n in df.columns), None)
    cols = []
    for field in CHAIN_TRANSACTIONS.fields:
        if field.name == "chain":
            cols.append(F.lit(chain).alias("chain"))
        elif field.name == "effective_gas_price":
            cols.append((F.col(paid).cast(field.dataType) if paid else F.lit(None).cast(field.dataType))
                        .alias(field.name))
        elif field.name == "block_timestamp" and "block_time" in df.columns and "block_timestamp" not in df.columns:
            cols.append(F.col("block_time").cast(field.dataType).alias(field.name))
        elif field.name == "from_address" and "from" in df.columns and "from_address" not in df.columns:
            cols.append(_text_address(df, "from").alias(field.name))
        elif field.name in ("from_address", "to_address") and field.name in df.columns:
            cols.append(_text_address(df, field.name).alias(field.name))
        elif field.name == "inserted_timestamp" and field.name not in df.columns:
            ts = "block_timestamp" if "block_timestamp" in df.columns else "block_time"
            cols.append(F.col(ts).cast(field.dataType).alias(field.name))
        else:
            cols.append(_column_or_null(df, field.name, field.dataType).alias(field.name))
    return df.select(*cols)


def legs_of_chain(df: DataFrame, chain: str) -> DataFrame:
    """A per-chain table of transfer legs in the ``transfer_legs`` layout.

    The key columns evt_tx_hash, evt_index and transfer_type are required."""
    _require(df, "evt_tx_hash", "evt_index", "transfer_type")
    return df.select(*[F.lit(chain).alias("blockchain") if f.name == "blockchain"
                       else _column_or_null(df, f.name, f.dataType).alias(f.name) for f in TRANSFER_LEGS.fields])


def ledger_transfers_of_chains(df: DataFrame) -> DataFrame:
    """A transfer table of all chains in the ``multichain_transfers`` layout.

    The key columns blockchain, tx_hash and evt_index are required."""
    _require(df, "blockchain", "tx_hash", "evt_index")
    day = F.to_date("block_time").alias("block_date")
    return df.select(*[day if f.name == "block_date" and f.name not in df.columns
                       else _column_or_null(df, f.name, f.dataType).alias(f.name)
                       for f in MULTICHAIN_TRANSFERS.fields])
