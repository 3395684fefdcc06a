"""Comparison of one result across two sources.

:func:`reconcile` takes two keyed tables with the same metric columns,
aligns them with a full outer join on the keys and, after unpivoting the
metrics, labels each key and metric ``match``, ``mismatch``, ``left_only``
or ``right_only``.  It works at any grain, from daily series down to single
wallets or transfers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within(left: Column, right: Column, rel_tol: float) -> Column:
    """Both NULL, or equal within ``rel_tol`` of the larger absolute value."""
    close = F.abs(left - right) <= F.lit(rel_tol) * F.greatest(F.abs(left), F.abs(right))
    return (left.isNull() & right.isNull()) | F.coalesce(close, F.lit(False))


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], metrics: Sequence[str],
              rel_tol: float = 1e-9, presence: bool = True) -> DataFrame:
    """Keys, metric, left_value, right_value, diff and status for every key in either side.

    With ``presence`` a key missing on one side gets ``left_only`` or
    ``right_only``; otherwise only values are compared.
    """
    keys = list(keys)
    l = left.select(*keys, F.lit(True).alias("_in_left"),
                    *[F.col(m).cast("double").alias(f"_l_{m}") for m in metrics])
    r = right.select(*keys, F.lit(True).alias("_in_right"),
                     *[F.col(m).cast("double").alias(f"_r_{m}") for m in metrics])
    joined = l.join(r, keys, "full")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_l_{m}").alias("left_value"),
                               F.col(f"_r_{m}").alias("right_value")) for m in metrics])
    long = joined.select(*keys, "_in_left", "_in_right", F.inline(pairs))
    lv, rv = F.col("left_value"), F.col("right_value")
    status = F.when(within(lv, rv, rel_tol), "match").otherwise("mismatch")
    if presence:
        status = (F.when(F.col("_in_left").isNull(), "right_only")
                  .when(F.col("_in_right").isNull(), "left_only").otherwise(status))
    return long.select(*keys, "metric", "left_value", "right_value", (lv - rv).alias("diff"),
                       status.alias("status"))
