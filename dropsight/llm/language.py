"""Language of a text from all evidence at hand, fused by Bayes' rule.

The text gives a likelihood per language from its byte pairs.  What the markup
declares and how the address ends are further evidence: how often each occurs
with each language is counted over the whole table.  The prior comes from the
host's other pages, smoothed towards its parent domain and that towards the
whole table, so a host with few pages leans on its relatives.  A text that
every known language explains worse than evenly spread byte pairs do is in
none of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.llm.letters import PAIRS, pair_counts
from dropsight.llm.main_text import main_texts
from dropsight.llm.tables import stored

OTHER = "other"
# Byte pairs of the whole table that count towards each language, so a few rows
# make a language without making its profile a copy of them.
COMMON_PAIRS = 500.0
# Neighbouring byte pairs depend on each other: a text counts as this many
# independent ones at most.
EVIDENCE = 60.0
SMOOTHING = 5.0


def _pair_totals(rows: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Byte-pair counts of all texts by declared language: a small fixed-size table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared = np.array([languages.index(d) if d in languages else -1
                                 for d in batch.column("declared").to_pylist()])
            total, at = np.zeros((len(languages), PAIRS), dtype=np.int64), 0
            for counts in pair_counts(batch.column("text")):
                own = declared[at:at + len(counts)]
                at += len(counts)
                for k in set(own.tolist()) - {-1}:
                    total[k] += counts[own == k].sum(axis=0)
            k, pair = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(k, pa.int64()), pa.array(pair, pa.int64()), pa.array(total[k, pair])],
                names=["k", "pair", "n"])

    totals = np.zeros((len(languages), PAIRS))
    for row in rows.select("declared", "text").mapInArrow(count, "k long, pair long, n long") \
            .groupBy("k", "pair").agg(F.sum("n").alias("n")).collect():
        totals[row["k"], row["pair"]] = row["n"]
    return totals


def declared_languages(rows: DataFrame) -> list[str]:
    """Two-letter codes that any row declares, in order: 676 at most, whatever the table's size."""
    return sorted(r["declared"] for r in rows.where(F.col("declared").rlike("^[a-z]{2}$"))
                  .select("declared").distinct().collect())


def pair_profiles(totals: np.ndarray) -> np.ndarray:
    """Frequencies of byte pairs by language, leaning on those of all languages, and a flat one last."""
    overall = totals.sum(axis=0) + 0.5
    smoothed = totals + COMMON_PAIRS * overall / overall.sum()
    flat = np.full((1, totals.shape[1]), 1.0 / totals.shape[1])
    return np.vstack((smoothed / smoothed.sum(axis=1, keepdims=True), flat))


def _shares(scored: DataFrame, keys: list[str], name: str, n: int) -> DataFrame:
    """Sum of the text-only probabilities of each language, by key."""
    sums = [F.sum(F.col("chance")[k]) for k in range(n)]
    return stored(scored.groupBy(*keys).agg(F.array(*sums).alias(name)), name)


def identify_languages(rows: DataFrame, languages: Sequence[str] | None = None) -> DataFrame:
    """Name each row's language: (id, language, probability, text_language).

    ``rows`` has id, text, declared (language code that the markup or the
    source states), suffix (last part of the address), domain and host; all
    but the id may be null, and null evidence is left out.  ``text_language``
    is the choice of the text alone.  The languages are all that the table
    declares, however rarely, unless given, and ``other`` for texts in none of them; without
    any, language and probability are null.  An empty text is
    judged by the other evidence; a very long one counts no more than a page of
    text.  Ties go to the first language by code.  Repeated rows count as further
    pages of their host; an empty table gives no rows; other columns are ignored.
    """
    rows = rows.select("id", F.lower(F.coalesce("text", F.lit(""))).alias("text"),
                       F.lower(F.substring("declared", 1, 2)).alias("declared"),
                       F.lower("suffix").alias("suffix"), F.lower("domain").alias("domain"),
                       F.lower("host").alias("host"))
    # Both passes over the texts start from the same table.
    rows = stored(rows, "evidence")
    known = declared_languages(rows) if languages is None else list(languages)
    if not known:
        return rows.select("id", F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_language"))
    weights = np.log(pair_profiles(_pair_totals(rows, known))).T
    languages, n = [*known, OTHER], len(known) + 1

    @F.arrow_udf("array<double>")
    def likelihood(texts: pa.Array) -> pa.Array:
        out = []
        for counts in pair_counts(texts):
            size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
            out += list(counts @ weights * np.minimum(EVIDENCE / size, 1.0))
        return pa.array(out, pa.list_(pa.float64()))

    def normal(logs: Column) -> Column:
        raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))

    scored = stored(rows.withColumn("likelihood", likelihood("text")).drop("text"), "likelihoods")
    scored = stored(scored.withColumn("chance", normal(F.col("likelihood"))), "chances")
    whole = scored.agg(*[F.sum(F.col("chance")[k]) for k in range(n)]).first()
    whole_count = float(sum(x or 0.0 for x in whole))
    share = [(x or 0.0) + 1.0 for x in whole]
    share = [x / sum(share) for x in share]

    joined = scored
    for key in ("declared", "suffix", "domain", "host"):
        table = _shares(scored.where(F.col(key).isNotNull()), [key], f"by_{key}", n)
        joined = joined.join(table, key, "left")

    shares = F.array(*[F.lit(x) for x in share])
    none = F.array(*[F.lit(0.0)] * n)

    def seen(name: str) -> Column:
        """Probability mass of each language under a key, this row left out."""
        others = F.zip_with(name, "chance", lambda mass, own: F.greatest(mass - own, F.lit(0.0)))
        return F.coalesce(others, none)

    def smoothed(name: str, above: Column) -> Column:
        total = F.aggregate(seen(name), F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(seen(name), above, lambda mass, usual: (mass + SMOOTHING * usual) / (total + SMOOTHING))

    def evidence(key: str) -> Column:
        """Log of how usual the key is in each language, up to a constant."""
        return F.when(F.col(key).isNull(), none).otherwise(
            F.zip_with(seen(f"by_{key}"), shares,
                       lambda mass, usual: F.log((mass + 0.5) / (usual * (whole_count + 1.0)))))

    def plus(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    joined = joined.withColumn("prior", smoothed("by_domain", shares))
    prior = F.transform(smoothed("by_host", F.col("prior")), lambda x: F.log(x))
    logs = plus(plus(F.col("likelihood"), prior), plus(evidence("declared"), evidence("suffix")))
    names = F.array(*[F.lit(x) for x in languages])

    def best(values: Column) -> Column:
        return names[(F.array_position(values, F.array_max(values)) - 1).cast("int")]

    return joined.withColumn("logs", logs).withColumn("posterior", normal(F.col("logs"))).select(
        "id", best(F.col("posterior")).alias("language"),
        F.array_max("posterior").alias("probability"), best(F.col("chance")).alias("text_language"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Rows for :func:`identify_languages` from (page_id, url, html).

    The text is the page's main text; the domain is the last two parts of the
    host name.
    """
    host = F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1), F.lit(""))
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1)
    found = pages.select(F.col("page_id").alias("id"), "html", host.alias("host"),
                         F.nullif(declared, F.lit("")).alias("declared"))
    return main_texts(found).select(
        "id", "text", "declared", "host", F.substring_index("host", ".", -1).alias("suffix"),
        F.substring_index("host", ".", -2).alias("domain"))
