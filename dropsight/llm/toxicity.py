"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents only, so tokens are labelled first: words that are
far more frequent in the toxic documents of the sample than in the others mark
their occurrences there.  The field learns a weight for each such word
and for staying in or leaving a toxic span.  Forward-backward marginals give
every token a probability; stretches of ordinary words, which all have the
same potentials, are crossed with one matrix power.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.llm.folds import held_out, training_rows

WORD = re.compile(r"\w+")
SPAN = 0.5


def telling_words(texts: list[list[str]], toxic: list[bool], least: int = 4) -> set[str]:
    """Words at home in toxic documents: far more frequent there than in others.

    Support is counted in different surroundings (the words before and after),
    so copies of one toxic document do not turn its ordinary words into signs.
    """
    around: dict[str, set[tuple[str, str]]] = defaultdict(set)
    found: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for words, is_toxic in zip(texts, toxic, strict=True):
        found[is_toxic].update(set(words))
        if is_toxic:
            for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                around[word].add((before, after))
    n_toxic, n_clean = max(sum(toxic), 1), max(len(toxic) - sum(toxic), 1)
    support = {word: min(len(places), found[1][word]) for word, places in around.items()}
    return {word for word, n in support.items()
            if n >= least and n / n_toxic > 20 * (found[0][word] + 1) / n_clean}


@dataclass
class ToxicField:
    """Two states (0 ordinary, 1 toxic) with log potentials.

    ``step[a, b]`` scores going from state a to b, ``ordinary`` and ``words``
    score state 1 for an ordinary and for a telling word.
    """

    step: np.ndarray
    ordinary: float
    words: dict[str, float]

    def _moves(self, weight: float) -> np.ndarray:
        return np.exp(self.step + np.array([0.0, weight]))

    @cached_property
    def _ordinary_moves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Eigenvalues (largest 1) and vectors, for any power of the ordinary step."""
        values, left = np.linalg.eig(self._moves(self.ordinary))
        return values / values.max(), left, np.linalg.inv(left)

    def marginals(self, gaps: list[int], weights: list[float]) -> list[float]:
        """Probability of state 1 at each telling word.

        ``gaps`` counts the ordinary words before each telling word and after
        the last one.
        """
        scaled, left, right = self._ordinary_moves

        def across(n: int) -> np.ndarray:
            return ((left * scaled ** n) @ right).real

        forward, messages = np.array([1.0, 0.0]), []
        for gap, weight in zip(gaps, weights, strict=False):
            forward = forward @ across(gap) @ self._moves(weight)
            forward = forward / forward.sum()
            messages.append(forward)
        backward, out = across(gaps[-1]) @ np.ones(2), []
        for k in range(len(weights) - 1, -1, -1):
            both = messages[k] * backward
            out.append(float(both[1] / both.sum()))
            backward = across(gaps[k]) @ self._moves(weights[k]) @ backward
            backward = backward / backward.sum()
        return out[::-1]

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """Highest token probability, and (start, end) of the toxic spans in ``text``."""
        if self.words.keys().isdisjoint(WORD.findall(text.lower())):
            return self.background(), []
        gaps, weights, places, gap = [], [], [], 0
        for match in WORD.finditer(text):
            weight = self.words.get(match.group().lower())
            if weight is None:
                gap += 1
                continue
            gaps.append(gap)
            weights.append(weight)
            places.append(match.span())
            gap = 0
        if not weights:
            return self.background(), []
        chances = self.marginals([*gaps, gap], weights)
        spans: list[tuple[int, int]] = []
        for n, (place, chance) in enumerate(zip(places, chances, strict=True)):
            if chance < SPAN:
                continue
            if spans and gaps[n] == 0 and spans[-1][1] == places[n - 1][1]:
                spans[-1] = (spans[-1][0], place[1])
            else:
                spans.append(place)
        return max(chances), spans

    def background(self) -> float:
        """Probability of state 1 at a word far from any telling word."""
        values, left, right = self._ordinary_moves
        k = int(values.real.argmax())
        both = left[:, k].real * right[k].real
        return float(both[1] / both.sum())


def fit_field(texts: list[str], toxic: list[bool], rounds: int = 6) -> ToxicField:
    """Learn the field from documents by gradient steps on the tokens' likelihood.

    Tokens count as toxic when they are telling words in a toxic document.
    Runs of ordinary words enter with their number of steps.
    """
    tokens = [WORD.findall(text.lower()) for text in texts]
    words = telling_words(tokens, toxic)
    seen: Counter[tuple[str, bool]] = Counter()
    moves = np.full((2, 2), 0.5)
    for row, is_toxic in zip(tokens, toxic, strict=True):
        state = 0
        for token in row:
            marked = is_toxic and token in words
            seen[token if token in words else "", marked] += 1
            moves[state, int(marked)] += 1
            state = int(marked)
    # With one feature per token the likelihood's maximum starts close to these
    # log odds; the rounds below settle words against transitions.
    step = np.log(moves / moves.sum(axis=1, keepdims=True))
    prior = math.log(moves[:, 1].sum() / moves[:, 0].sum())
    field = ToxicField(step, 0.0, {
        w: math.log((seen[w, True] + 0.5) / (seen[w, False] + 0.5)) - prior for w in sorted(words)})
    cases = []
    for row, is_toxic in zip(tokens, toxic, strict=True):
        gaps, found, gap = [], [], 0
        for token in row:
            if token in field.words:
                gaps.append(gap)
                found.append(token)
                gap = 0
            else:
                gap += 1
        if found:
            cases.append(([*gaps, gap], found, float(is_toxic)))
    for _ in range(rounds if cases else 0):
        slope: dict[str, float] = defaultdict(float)
        for gaps, found, target in cases:
            chances = field.marginals(gaps, [field.words[w] for w in found])
            for word, chance in zip(found, chances, strict=True):
                slope[word] += target - chance
        if max(map(abs, slope.values())) < 0.05:
            break
        for word, change in slope.items():
            count = seen[word, True] + seen[word, False]
            field.words[word] += 4 * change / count - 0.001 * field.words[word]
    return field


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> DataFrame:
    """Score every document and name its toxic spans.

    ``labels`` has (doc_id, toxic); at most ``sample`` labelled rows outside
    the held-out third are learned from, half of each class if there are
    enough.  Returns doc_id, held_out, score (the highest token probability),
    predicted (score >= 0.7) and spans (start and end character of each toxic
    span in the text).  Null and empty texts get the probability of an ordinary
    word and no span; null and repeated ids are returned as they are; without a
    usable label nothing is toxic; an empty table gives no rows; other columns
    are ignored.
    """
    rows = training_rows(docs, labels, "toxic", sample).collect()
    rows.sort()
    field = fit_field([r["text"] for r in rows], [r["label"] == 1 for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.tag(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [f[0] for f in found],
                                "spans": [[{"start": a, "end": b} for a, b in f[1]] for f in found]})

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        score, "doc_id long, score double, spans array<struct<start: long, end: long>>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
