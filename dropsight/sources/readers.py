"""Readers for the provider tables, always with a declared schema.

A table is addressed by a folder (``root``) and its name; the reader looks
for ``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dropsight.session import ensure_utc
from dropsight.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one provider table under its declared schema."""
    ensure_utc(spark)
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The provider tables under one folder, read lazily."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def token_transfers(self) -> DataFrame:
        return self.table("token_transfers")

    @property
    def multichain_transfers(self) -> DataFrame:
        return self.table("multichain_transfers")

    @property
    def transfer_legs(self) -> DataFrame:
        return self.table("transfer_legs")

    @property
    def chain_transactions(self) -> DataFrame:
        return self.table("chain_transactions")

    @property
    def native_transfers(self) -> DataFrame:
        return self.table("native_transfers")

    @property
    def address_labels(self) -> DataFrame:
        return self.table("address_labels")

    @property
    def token_prices(self) -> DataFrame:
        return self.table("token_prices")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")
