"""Document quality by voting of the nearest labelled documents.

Texts become latent-semantic vectors: weighted counts of byte pairs and of
repetition levels, projected on the main directions of the labelled sample.
Every document is compared with all labelled vectors by exact cosine products,
block by block, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.llm.folds import held_out, training_rows
from dropsight.llm.letters import PAIRS, pair_counts
from dropsight.llm.words import hashed_words

LEVELS = 12


def _repetition(texts: pa.Array) -> np.ndarray:
    """One-hot levels: different words, words equal to the one before, and length."""
    out = np.zeros((len(texts), 3 * LEVELS))
    for words in hashed_words(texts):
        ends = np.cumsum(np.bincount(words.row, minlength=words.last - words.first))
        begin = 0
        for row, end in enumerate(ends.tolist(), words.first):
            own = words.hashes[begin:end]
            n = max(len(own), 1)
            repeats = np.count_nonzero(own[1:] == own[:-1]) / n
            for k, level in enumerate((len(np.unique(own)) / n * LEVELS,
                                       np.sqrt(repeats) * LEVELS, np.log2(n))):
                out[row, k * LEVELS + min(int(level), LEVELS - 1)] = 1
            begin = end
    return out


def text_terms(texts: pa.Array) -> np.ndarray:
    """Damped term counts of each text, scaled to unit length."""
    pairs = np.concatenate([np.sqrt(c) for c in pair_counts(texts)] or [np.zeros((0, PAIRS))])
    pairs /= np.maximum(np.linalg.norm(pairs, axis=1, keepdims=True), 1e-9)
    return np.hstack((pairs, 0.5 * _repetition(texts))).astype(np.float32)


@dataclass
class Neighbours:
    """Labelled vectors and the projection that made them; a few megabytes at most."""

    center: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms - self.center) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest vectors, weighted by cosine."""
        cosine = self.project(terms) @ self.vectors.T
        voters = min(self.voters, cosine.shape[1])
        nearest = np.argpartition(-cosine, voters - 1, axis=1)[:, :voters]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6) ** 4
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def fit_neighbours(rows: DataFrame, dimensions: int = 48, voters: int = 15) -> Neighbours | None:
    """Project the sampled rows (text, label); None without any row."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for row in text_terms(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column("label").cast(pa.int64())],
                names=["terms", "label"])

    sample = rows.mapInArrow(terms, "terms binary, label long").collect()
    if not sample:
        return None
    sample.sort()
    matrix = np.stack([np.frombuffer(r["terms"], dtype=np.float32) for r in sample])
    center = matrix.mean(axis=0)
    spread = (matrix - center).T @ (matrix - center)
    _, directions = np.linalg.eigh(spread.astype(np.float64))
    model = Neighbours(center, directions[:, ::-1][:, :dimensions].astype(np.float32),
                       np.zeros((0, 0)), np.array([r["label"] for r in sample], dtype=np.float32),
                       voters)
    model.vectors = model.project(matrix)
    return model


def quality_score(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> Column:
    """The score (0 to 1) of the ``text`` column, learned from ``docs`` and ``labels``.

    At most ``sample`` labelled rows outside the held-out third are learned
    from, half of each class.  Null texts count as empty.
    """
    model = fit_neighbours(training_rows(docs, labels, "quality", sample))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.full(len(texts), 0.5))
        parts = [shared.value.score(text_terms(texts.slice(at, 1000)))
                 for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]).astype(np.float64))

    return score(F.col("text"))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (score >= 0.5).

    ``labels`` has (doc_id, quality).  Only the text is scored.  Null texts
    count as empty and are scored like them; null and repeated ids are returned
    as they are; without any usable label every score is 0.5; an empty table
    gives no rows; other columns are ignored.
    """
    scored = docs.select("doc_id", quality_score(docs, labels, sample).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
