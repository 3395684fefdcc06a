"""Approximate distinct counts that stay exact for small groups.

``approx_count_distinct`` (HyperLogLog++) ships one fixed-size sketch per
group and task instead of every distinct value, which is what makes a daily
distinct count cheap over the whole history.  Its relative error is small
for large groups, but a small group can be off by one.  Groups whose
estimate is below ``exact_below`` are therefore recounted exactly in a
second pass that only shuffles the values of those small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(rows: DataFrame, keys: Sequence[str], value: str, name: str,
                      rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per group: an estimate of distinct non-NULL ``value``, exact for small groups."""
    keys = list(keys)
    sketch = rows.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = sketch.filter(F.col("_est") < exact_below).select(*keys)
    exact = rows.join(small, keys, "left_semi").groupBy(*keys).agg(
        F.count_distinct(value).alias("_exact"))
    out = sketch.join(exact, keys, "left")
    return out.select(*keys, F.coalesce("_exact", "_est").cast("bigint").alias(name))
