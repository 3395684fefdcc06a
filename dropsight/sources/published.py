"""Stored tables whose partitions are replaced together, all or none.

Spark's dynamic partition overwrite deletes the old partition folders before
it moves the new ones in, so a job lost in between leaves a hole.  Here each
write goes to a folder of its own, ``<table>/_versions/write=<id>``, and the
file ``<table>/CURRENT`` says which write every partition is read from.
Replacing that one file publishes a write.  A job stopped earlier leaves the
table as it was, and folders it left behind are never read.

Each table has one writer at a time.  ``CURRENT`` holds one short entry per
partition, as many as Spark lists on its driver to read the table.  Replaced
versions stay on disk for readers that still use them; :func:`unused_folders`
names them for a clean-up job.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropsight.sources.storage import list_folders, path_exists, read_marker, write_marker

CURRENT = "CURRENT"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _state(spark: SparkSession, table: str) -> dict:
    text = read_marker(spark, f"{table}/{CURRENT}")
    return json.loads(text) if text else {"parts": {}, "written": {}, "source": {}}


def is_published(spark: SparkSession, table: str) -> bool:
    return path_exists(spark, f"{table}/{CURRENT}")


def partition_versions(spark: SparkSession, table: str) -> dict[str, str]:
    """The write that each partition of the table is read from."""
    return _state(spark, table)["parts"]


def _values(part: str) -> tuple[str, ...]:
    """Partition values of a folder name such as ``chain=a/block_date=2025-01-01``."""
    return tuple(unquote(level.split("=", 1)[1]) for level in part.split("/"))


def read_published(spark: SparkSession, table: str, schema: StructType,
                   only: set[str] | None = None) -> DataFrame:
    """The published rows in the column order of ``schema``; of the partitions ``only``, if given."""
    state = _state(spark, table)
    parts = {p: w for p, w in state["parts"].items() if only is None or p in only}
    if not parts:
        return spark.createDataFrame([], schema)
    base = f"{table}/_versions"
    live = Counter(parts.values())
    # A write that is read whole is one path, so that Spark lists it in one go.
    whole = {w for w, n in live.items() if n == state["written"][w]}
    paths = [f"{base}/{w}" for w in sorted(whole)]
    paths += [f"{base}/{w}/{p}" for p, w in sorted(parts.items()) if w not in whole]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, partitions: tuple[str, ...],
                       stale: DataFrame | None = None, source: dict[str, str] | None = None) -> None:
    """Publish ``rows`` in place of the ``stale`` partitions and of those that the rows fall in.

    ``stale`` has one row per partition to replace; one that gets no rows
    disappears.  ``source`` records the partition versions of the table that
    the rows were made from, for :func:`changed_partitions`.
    """
    write = f"write={uuid.uuid4().hex}"
    folder = f"{table}/_versions/{write}"
    rows.hint("rebalance", *partitions).write.partitionBy(*partitions) \
        .option("compression", "zstd").parquet(folder)
    written = list_folders(spark, folder, len(partitions))
    state = _state(spark, table)
    gone = set()
    if stale is not None:
        # One small row per partition.
        for row in stale.select(*[F.col(p).cast("string") for p in partitions]).distinct().collect():
            gone.add(tuple(NULL_PARTITION if v in (None, "") else v for v in row))
    parts = {p: w for p, w in state["parts"].items() if _values(p) not in gone}
    parts |= dict.fromkeys(written, write)
    counts = state["written"] | {write: len(written)}
    used = set(parts.values())
    write_marker(spark, f"{table}/{CURRENT}", json.dumps({
        "parts": parts, "written": {w: n for w, n in counts.items() if w in used},
        "source": state["source"] if source is None else source}))


def changed_names(now: dict[str, str], before: dict[str, str]) -> set[str]:
    """Partitions written, replaced or emptied between two states of a table."""
    return {p for p in now.keys() | before.keys() if now.get(p) != before.get(p)}


def partition_rows(spark: SparkSession, names: set[str], schema: str) -> DataFrame:
    """Partition folder names as rows with the typed columns of ``schema``."""
    values = [tuple(None if v == NULL_PARTITION else v for v in _values(name)) for name in sorted(names)]
    types = StructType.fromDDL(schema)
    text = spark.createDataFrame(values, ", ".join(f"{f.name} string" for f in types))
    return text.select(*[F.col(f.name).cast(f.dataType) for f in types])


def changed_partitions(spark: SparkSession, table: str, derived: str, schema: str) -> DataFrame:
    """Partitions of ``table`` that changed since ``derived`` was last made from it.

    The comparison uses published states only, so what a stopped job left
    undone shows up again in the next run.
    """
    names = changed_names(partition_versions(spark, table), _state(spark, derived)["source"])
    return partition_rows(spark, names, schema)


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Partition folders that no longer belong to the table, or never did."""
    state = _state(spark, table)
    if not state["parts"]:
        return []
    depth = next(iter(state["parts"])).count("/") + 1
    live = {f"{w}/{p}" for p, w in state["parts"].items()}
    return [f"{table}/_versions/{name}" for name in list_folders(spark, f"{table}/_versions", depth + 1)
            if name not in live]
