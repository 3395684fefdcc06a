"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept.  ``run`` writes every stage's
result to the shared checkpoint folder and returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsight.llm.language import OTHER, identify_languages
from dropsight.llm.line_dedup import without_repeated_lines
from dropsight.llm.minhash import near_duplicates
from dropsight.llm.packing import pack_documents
from dropsight.llm.quality import quality_score
from dropsight.llm.queries import tokenizer_file
from dropsight.llm.tables import read_table, stored

# A document goes when no language reaches this probability.
LEAST_CERTAIN = 0.5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among the dropped ones."""
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti") \
        .select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the nearest labelled ones call low quality."""
    return docs.where(quality_score(docs, read_table(spark, folder, "labels")) >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the table's languages; the source acts as the host."""
    found = identify_languages(docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
        F.col("source").alias("host"), F.lit(None).cast("string").alias("domain"),
        F.lit(None).cast("string").alias("suffix")))
    return _without(docs, found.where((F.col("language") == OTHER) | (F.col("probability") < LEAST_CERTAIN))
                    .withColumnRenamed("id", "doc_id"))


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of each repeated line."""
    return without_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept and doc_id is not null"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
