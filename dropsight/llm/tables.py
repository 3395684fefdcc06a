"""Tables that a job writes for itself between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dropsight.sources.storage import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs no more than its running tasks.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like ``stored``, with rows dealt out by a column: joins on it don't move them again.

    Spark keeps the number of buckets in its catalog only, so the table is
    registered until it has been read; its files stay as those of ``stored`` do.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"dropsight_{name}_{uuid.uuid4().hex}"
    df.repartition(buckets, column).write.format("parquet").option("compression", "zstd") \
        .option("path", new_run_folder(spark, f"llm/{name}")).bucketBy(buckets, column).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return kept
