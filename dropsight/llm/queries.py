"""Corpus jobs over a folder of Parquet tables.

Each job takes the session and the folder and returns a DataFrame.  They run
the operators of this subpackage over whole tables with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsight.llm.bpe import encode_texts
from dropsight.llm.exact_dedup import exact_duplicates
from dropsight.llm.language import identify_languages, page_evidence
from dropsight.llm.main_text import main_texts
from dropsight.llm.minhash import near_duplicates
from dropsight.llm.packing import pack_documents
from dropsight.llm.passages import without_repeated_passages
from dropsight.llm.quality import quality_scores
from dropsight.llm.resampling import importance_resample
from dropsight.llm.tables import read_table
from dropsight.llm.toxicity import toxicity_scores
from dropsight.llm.vector_links import linked_vectors


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays and the size of its group."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents"),
                           tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens: where each piece of each document lies."""
    packed = pack_documents(read_table(spark, folder, "documents"),
                            tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word runs."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxicity_scores(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal embeddings of one label: links, group and the one that stays."""
    return linked_vectors(read_table(spark, folder, "embeddings"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_texts(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, markup, address and host."""
    found = identify_languages(page_evidence(read_table(spark, folder, "pages")))
    return found.withColumnRenamed("id", "page_id")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return importance_resample(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is 400-byte passages found elsewhere, and a digest of the rest."""
    cut = without_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
