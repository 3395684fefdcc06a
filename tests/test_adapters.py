"""Provider-shape adapters and the reference campaign presets.

Addresses and amounts below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropsight.campaigns import load_campaign_set
from dropsight.presets import reference_campaigns
from dropsight.plans.provider_reports import write_series
from dropsight.sources.adapters import (
    curated_transactions_of_chain,
    curated_transfers_of_chain,
    ledger_transfers_of_chains,
    legs_of_chain,
)
from dropsight.sources.schemas import CHAIN_TRANSACTIONS, TOKEN_TRANSFERS


def shape(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_presets_validate(spark):
    for layout in ("ledger", "curated"):
        c = load_campaign_set(reference_campaigns(spark, layout))
        assert c.count == 2 and c.chains == ("arbitrum", "optimism")
    ends = {r["campaign_id"]: str(r["activity_end"])
            for r in load_campaign_set(reference_campaigns(spark, "curated")).frame.collect()}
    assert ends["op_2022"] == "2022-07-01"


def test_paid_gas_price_names(spark):
    when = datetime(2024, 1, 2, 3, 4, 5)
    for name in ("gas_price_paid", "EFFECTIVE_GAS_PRICE"):
        df = spark.createDataFrame(
            [("0xaa", when, "0xAbC", 21000, Decimal(5))],
            f"tx_hash string, block_timestamp timestamp, from_address string, gas_used bigint, {name} decimal(38,0)")
        out = curated_transactions_of_chain(df, "arbitrum")
        assert shape(out.schema) == shape(CHAIN_TRANSACTIONS)
        row = out.collect()[0]
        assert (row["chain"], row["effective_gas_price"], row["from_address"]) == ("arbitrum", 5, "0xabc")


def test_binary_addresses_become_hex_text(spark):
    when = datetime(2024, 1, 2, 3, 4, 5)
    df = spark.createDataFrame(
        [(when, bytearray(b"\x0a\xbc"), bytearray(b"\x01"), None, Decimal(7))],
        "block_timestamp timestamp, contract_address binary, from_address binary, "
        "to_address binary, raw_amount decimal(38,0)")
    with pytest.raises(ValueError, match="tx_hash, event_index"):
        curated_transfers_of_chain(df, "optimism")
    df = df.withColumns({"tx_hash": F.lit("0x01"), "event_index": F.lit(0)})
    out = curated_transfers_of_chain(df, "optimism")
    assert shape(out.schema) == shape(TOKEN_TRANSFERS)
    row = out.collect()[0]
    assert (row["contract_address"], row["from_address"], row["to_address"]) == ("0x0abc", "0x01", None)


def test_ledger_tables_need_their_keys(spark):
    when = datetime(2024, 1, 2, 3, 4, 5)
    legs = spark.createDataFrame([(when, bytearray(b"\x0a"), "send", 3)],
                                 "evt_block_time timestamp, evt_tx_hash binary, transfer_type string, evt_index int")
    assert legs_of_chain(legs, "arbitrum").collect()[0]["blockchain"] == "arbitrum"
    with pytest.raises(ValueError, match="evt_index"):
        legs_of_chain(legs.drop("evt_index"), "arbitrum")
    moves = spark.createDataFrame([("optimism", when, bytearray(b"\x0a"), 3)],
                                  "blockchain string, block_time timestamp, tx_hash binary, evt_index long")
    assert str(ledger_transfers_of_chains(moves).collect()[0]["block_date"]) == "2024-01-02"
    with pytest.raises(ValueError, match="tx_hash"):
        ledger_transfers_of_chains(moves.drop("tx_hash"))


def test_written_series_run_by_date(spark, tmp_path):
    rows = [("curated", "c", "gas_daily", date(2025, 1, d), d, "tx_count", float(d)) for d in range(28, 0, -1)]
    series = spark.createDataFrame(rows, "provider string, campaign_id string, analysis string, day date, "
                                         "position int, measure string, value double")
    write_series(series, str(tmp_path / "series"))
    files = list((tmp_path / "series").rglob("*.parquet"))
    assert len(files) == 1
    days = [r["day"] for r in spark.read.parquet(str(files[0])).collect()]
    assert days == sorted(days) and len(days) == 28
