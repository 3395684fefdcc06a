"""Ordered-sequence helpers that never put a whole key into one task.

Sessionisation, feed-gap detection and price-change alerts all need, for
each row, the previous row of the same key (a wallet, a token).  A plain
``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task, which a hot key (the distributor, a busy relayer, a token's whole
feed) turns into a straggler.  Here the key is split into day chunks:
``lag`` runs inside (key, day), and the first row of each day takes the
last value of the key's latest earlier day from a per-(key, day) summary,
whose size is bounded by the number of days, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str],
                  chunk_col: str = "_chunk") -> DataFrame:
    """Add ``prev_<order_col>`` and ``prev_<v>`` for each value column.

    The previous row is the latest row of the same key ordered by
    ``order_col`` (ties broken by the value columns, so the result is
    deterministic).  The first row of a key gets NULLs.
    """
    keys = list(keys)
    # Named here, or the window would keep a partitioning by the keys alone.
    chunked = df.withColumn(chunk_col, F.to_date(order_col)).repartition(*keys, chunk_col)
    order = [F.col(order_col)] + [F.col(v) for v in value_cols]
    w_in = Window.partitionBy(*keys, chunk_col).orderBy(*order)
    local = chunked.select(
        "*",
        F.lag(order_col).over(w_in).alias(f"_lp_{order_col}"),
        *[F.lag(v).over(w_in).alias(f"_lp_{v}") for v in value_cols],
        F.row_number().over(w_in).alias("_pos"),
    )
    last_of_chunk = chunked.groupBy(*keys, chunk_col).agg(
        F.max_by(F.struct(F.col(order_col).alias("o"), *[F.col(v).alias(v) for v in value_cols]),
                 F.struct(*order)).alias("_last"))
    w_chunks = Window.partitionBy(*keys).orderBy(chunk_col)
    carried = last_of_chunk.select(*keys, chunk_col,
                                   F.lag("_last").over(w_chunks).alias("_carry"))
    joined = local.join(carried, [*keys, chunk_col], "inner")
    first = F.col("_pos") == 1
    out = joined.select(
        *[c for c in df.columns],
        F.when(first, F.col("_carry.o")).otherwise(F.col(f"_lp_{order_col}"))
        .alias(f"prev_{order_col}"),
        *[F.when(first, F.col(f"_carry.{v}")).otherwise(F.col(f"_lp_{v}")).alias(f"prev_{v}")
          for v in value_cols],
    )
    return out


def running_number(df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str,
                   out_col: str, tie_cols: Sequence[str] = ()) -> DataFrame:
    """Running count of true ``flag_col`` per key in ``order_col`` order (inclusive).

    Counted per (key, day) and carried across days from a per-day summary,
    so no task holds a whole key.
    """
    keys = list(keys)
    chunk = "_rchunk"
    chunked = df.withColumn(chunk, F.to_date(order_col))
    order = [F.col(order_col)] + [F.col(c) for c in tie_cols]
    w_in = (Window.partitionBy(*keys, chunk).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_local", F.sum(F.col(flag_col).cast("long")).over(w_in))
    per_chunk = chunked.groupBy(*keys, chunk).agg(
        F.sum(F.col(flag_col).cast("long")).alias("_in_chunk"))
    w_chunks = (Window.partitionBy(*keys).orderBy(chunk)
                .rowsBetween(Window.unboundedPreceding, -1))
    before = per_chunk.select(*keys, chunk,
                              F.coalesce(F.sum("_in_chunk").over(w_chunks), F.lit(0)).alias("_before"))
    joined = local.join(before, [*keys, chunk], "inner")
    return joined.select(*df.columns, (F.col("_before") + F.col("_local")).alias(out_col))
