"""Stored tables and reports: updates equal a full run, and a stop loses nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dropsight import reports
from dropsight.campaigns import load_campaign_set
from dropsight.plans import updates
from dropsight.sources import published
from dropsight.sources.readers import read_table

NAMES = ("curated_activity_share", "curated_wallet_behavior", "curated_token_retention",
         "curated_daily_price", "curated_gas_daily")
SCHEMA = "k int, v string, day string"


def _rounded(df):
    """Rows by campaign and day; doubles to nine digits, as sums may add up in another order."""
    key = lambda value: f"{value:.9g}" if isinstance(value, float) else str(value)
    return sorted(tuple(key(v) for v in row) for row in df.collect())


def test_updated_reports_equal_a_full_run(spark, test_data, tmp_path, monkeypatch):
    root = f"{test_data}/sf0.001"
    campaigns = load_campaign_set(read_table(spark, root, "campaigns"))
    raw = [read_table(spark, root, name) for name in ("token_transfers", "chain_transactions")]
    folder = str(tmp_path / "stored")
    late = F.col("inserted_timestamp") > F.lit("2025-06-01").cast("timestamp")
    first = updates.update_stored_reports(spark, folder, campaigns, *[t.filter(~late) for t in raw])
    assert {r["change"] for r in first.collect()} == {"added"}
    before = {name: updates.stored_report(spark, folder, name).collect() for name in NAMES}

    # A run that stops after the tables are merged leaves the reports as they were.
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(updates, "write_marker", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            updates.update_stored_reports(spark, folder, campaigns, *[t.filter(late) for t in raw])
    assert before == {name: updates.stored_report(spark, folder, name).collect() for name in NAMES}

    # The next run has no new rows, yet reports what the stopped one had merged.
    nothing = [t.limit(0) for t in raw]
    changes = {(r["report"], r["campaign_id"], r["day"]): r["change"]
               for r in updates.update_stored_reports(spark, folder, campaigns, *nothing).collect()}
    expected = {}
    for name in NAMES:
        after = updates.stored_report(spark, folder, name)
        assert _rounded(after) == _rounded(getattr(reports, name)(spark, root).select(*after.columns))
        day = updates.DAY_COLUMNS.get(name)
        old, new = ({(r["campaign_id"], r[day] if day else None): [
            f"{v:.9g}" if isinstance(v, float) else v for v in r] for r in rows}
            for rows in (before[name], after.collect()))
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                expected[(name, *key)] = ("added" if key not in old else
                                          "removed" if key not in new else "changed")
    assert changes == expected and changes
    assert updates.update_stored_reports(spark, folder, campaigns, *nothing).count() == 0


def test_changes_tell_rounding_from_real_differences(spark):
    schema = "campaign_id string, total double"
    before = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", None), ("d", None), ("e", 2.0)], schema)
    after = spark.createDataFrame([("a", 1.0 + 1e-12), ("b", 1.001), ("c", 0.0), ("d", None), ("f", 2.0)], schema)
    got = {r["campaign_id"]: r["change"]
           for r in updates.report_changes("curated_wallet_behavior", before, after).collect()}
    assert got == {"b": "changed", "c": "changed", "e": "removed", "f": "added"}


def test_a_stopped_write_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    schema = spark.createDataFrame([], SCHEMA).schema
    content = lambda: sorted(map(tuple, published.read_published(spark, table, schema).collect()))
    assert content() == []
    old = [(1, "a", "001"), (2, "b", "002:x"), (3, "c", None)]
    published.replace_partitions(spark, table, spark.createDataFrame(old, SCHEMA).filter("day is not null"), ("day",))
    published.replace_partitions(spark, table, spark.createDataFrame(old[2:], SCHEMA), ("day",))
    assert content() == old

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    new = spark.createDataFrame([(4, "d", "001")], SCHEMA)
    stale = spark.createDataFrame([("002:x",), (None,)], "day string")
    with monkeypatch.context() as patch:
        patch.setattr(published, "write_marker", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            published.replace_partitions(spark, table, new, ("day",), stale=stale)
    assert content() == old
    published.replace_partitions(spark, table, new, ("day",), stale=stale)
    assert content() == [(4, "d", "001")]
    # Three replaced partitions and the one of the stopped write.
    assert len(published.unused_folders(spark, table)) == 4
