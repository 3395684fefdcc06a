"""Compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("token_transfers", "multichain_transfers", "transfer_legs", "chain_transactions",
          "token_prices", "campaigns", "events", "native_transfers", "address_labels")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _same(a, b, rel: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple, key_idx: list[int]):
    return tuple((row[i] is None, "" if row[i] is None else str(_norm(row[i]))) for i in key_idx)


def assert_matches(spark_df, root: str, sql: str, key: list[str], rel: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal those of ``sql`` (same columns, keyed rows)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    idx = [s_cols.index(k) for k in key] if key else list(range(len(s_cols)))
    s_sorted = sorted(s_rows, key=lambda r: _sort_key(r, idx))
    d_sorted = sorted(d_rows, key=lambda r: _sort_key(r, idx))
    for sr, dr in zip(s_sorted, d_sorted):
        for c, a, b in zip(s_cols, sr, dr):
            assert _same(a, b, rel), f"{c}: spark {a!r} vs duckdb {b!r} in row {sr}"
    return len(s_rows)
