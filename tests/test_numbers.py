"""Thresholds compared exactly, on amounts made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dropsight.functions.numbers import at_least_share, at_most_share
from dropsight.operators.graph import connected_components, pagerank


@pytest.mark.parametrize(("scale", "sent", "received", "share", "least", "most"), [
    (0, "10000000", "30000000", 0.33333335, False, True),
    (0, "10000001", "30000000", 0.33333335, True, False),
    (0, "5" + "0" * 36, "1" + "0" * 37, 0.5, True, True),
    (0, "4" + "9" * 36, "1" + "0" * 37, 0.5, False, True),
    (0, "25", "2", 12.5, True, True),
    (18, "1000000000000000.000000000000000001", "1000000000000000", 1.0, True, False),
    (18, "0.3", "0.3", 1.0, True, True),
])
def test_shares_are_exact(spark, scale, sent, received, share, least, most):
    kind = f"decimal(38,{scale})"
    df = spark.createDataFrame([(Decimal(sent), Decimal(received), share)],
                               f"sent {kind}, received {kind}, share double")
    row = df.select(at_least_share("sent", "received", "share", scale),
                    at_most_share("sent", "received", "share", scale)).first()
    assert tuple(row) == (least, most)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(500).select(F.lit("g").alias("graph"), F.col("id").alias("src"),
                                    (F.col("id") + 1).alias("dst"))
    found = connected_components(edges).select("component").distinct().collect()
    assert [r[0] for r in found] == [0]


def test_pagerank_is_the_fixed_point(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "e")]
    found = {r["node"]: r["score"] for r in pagerank(spark.createDataFrame(
        [("g", a, b, 1.0) for a, b in edges], "graph string, src string, dst string, weight double")).collect()}
    out = {n: [b for a, b in edges if a == n] for n in found}
    for node, score in found.items():
        flow = sum(found[a] / len(out[a]) for a, b in edges if b == node) + found["e"] / 5
        assert score == pytest.approx(0.15 / 5 + 0.85 * flow, abs=1e-8)
