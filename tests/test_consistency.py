"""Laws between jobs: incremental paths equal batch paths, approximations stay
within their bounds, and graph results equal a brute-force computation."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from dropsight import reports
from dropsight.plans import cohort_reports, curated, refresh
from dropsight.sources import clean, ingest
from dropsight.sources.readers import read_table
from dropsight.sources.storage import read_marker, write_marker
from dropsight.streaming import jobs as streams


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def small(test_data):
    return f"{test_data}/sf0.001"


def test_merge_equals_full_ingest(spark, small):
    whole = reports.ingest_token_transfers(spark, small)
    for cutoff in (None, "2025-03-01 00:00:00", "2020-01-01 00:00:00"):
        merged = reports.merge_transfer_updates(spark, small, cutoff)
        assert rows(merged) == rows(whole)


def test_resume_after_a_stop_equals_full_ingest(spark, small, tmp_path):
    # A short file: the rows loaded on the ten earliest load days.
    raw = read_table(spark, small, "token_transfers")
    days = [r[0] for r in raw.select(F.to_date("inserted_timestamp")).distinct()
            .orderBy(F.to_date("inserted_timestamp")).limit(10).collect()]
    part = raw.filter(F.to_date("inserted_timestamp").isin(days))
    src = tmp_path / "src"
    part.write.parquet(str(src / "token_transfers.parquet"))
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    first = ingest.resume_transfer_ingest(spark, str(src), table, progress, max_batches=4)
    second = ingest.resume_transfer_ingest(spark, str(src), table, progress)
    assert len(first) == 4 and len(first) + len(second) == len(days)
    assert not set(first) & set(second)
    expected = clean.clean_transfers(part)
    # A batch that was written but never recorded is not read.
    part.limit(5).write.parquet(f"{table}/unfinished")
    assert rows(ingest.resumed_transfers(spark, table, progress), expected.columns) == rows(expected)


def test_backlog_of_load_days_is_written_in_one_pass(spark, small, tmp_path):
    raw = read_table(spark, small, "token_transfers")
    first = raw.agg(F.to_date(F.min("inserted_timestamp"))).collect()[0][0]
    # The same transfers loaded again on three later days, with one repeat of every row.
    day = raw.filter(F.to_date("inserted_timestamp") == F.lit(first))
    part = day.unionByName(day)
    for later in (1, 2, 3):
        part = part.unionByName(day.withColumn(
            "inserted_timestamp", F.col("inserted_timestamp") + F.expr(f"INTERVAL {later} DAYS")))
    src, table, progress = (str(tmp_path / name) for name in ("src", "table", "progress"))
    part.write.parquet(f"{src}/token_transfers.parquet")
    days = ingest.resume_transfer_ingest(spark, src, table, progress)
    assert days == [str(first + timedelta(days=n)) for n in range(4)]
    assert len(list((tmp_path / "table").iterdir())) == 1
    # Stopped before the last two days were recorded, the table holds the first two.
    for name in days[:2]:
        write_marker(spark, f"{tmp_path}/stopped/{name}", read_marker(spark, f"{progress}/{name}"))
    expected = clean.clean_transfers(part.filter(F.to_date("inserted_timestamp") <= F.lit(days[1])))
    assert rows(ingest.resumed_transfers(spark, table, f"{tmp_path}/stopped"), expected.columns) == rows(expected)
    assert ingest.resume_transfer_ingest(spark, src, table, f"{tmp_path}/stopped") == days[2:]
    expected = clean.clean_transfers(part)
    assert rows(ingest.resumed_transfers(spark, table, f"{tmp_path}/stopped"), expected.columns) == rows(expected)


def test_rows_without_a_load_time_stop_the_resumable_ingest(spark, small, tmp_path):
    raw = read_table(spark, small, "token_transfers").limit(3)
    raw.withColumn("inserted_timestamp", F.lit(None).cast("timestamp")) \
        .write.parquet(f"{tmp_path}/src/token_transfers.parquet")
    with pytest.raises(ValueError, match="inserted_timestamp"):
        ingest.resume_transfer_ingest(spark, f"{tmp_path}/src", f"{tmp_path}/table", f"{tmp_path}/progress")


def test_large_load_days_are_written_alone():
    sizes = [5, 10, ingest.SMALL_DAY_ROWS + 1, 7, *[ingest.SMALL_DAY_ROWS] * 41]
    days = [Row(load_day=n, row_count=size) for n, size in enumerate(sizes)]
    assert ingest.days_per_write(days) == [[0, 1], [2], [*range(3, 43)], [43, 44]]
    assert ingest.days_per_write([]) == []


def test_stream_ingest_restarts_without_duplicates(spark, small, tmp_path):
    raw = read_table(spark, small, "token_transfers")
    src = tmp_path / "stream"
    cut = raw.select(F.percentile_approx("inserted_timestamp", 0.5)).collect()[0][0]
    raw.filter(F.col("inserted_timestamp") < F.lit(cut)).write.parquet(str(src / "part1"))
    folder = str(tmp_path / "job")
    streams.stream_transfer_ingest(spark, str(src / "*"), folder)
    raw.filter(F.col("inserted_timestamp") >= F.lit(cut)).write.parquet(str(src / "part2"))
    # The whole file again as a third load: repeats and reloads only.
    raw.write.parquet(str(src / "part3"))
    table = streams.stream_transfer_ingest(spark, str(src / "*"), folder, max_files=1)
    expected = clean.clean_transfers(raw)
    assert rows(table, expected.columns) == rows(expected)


def test_stream_positions_equal_batch_positions(spark, small):
    cols = ["campaign_id", "wallet", "received", "sent", "sent_capped", "is_sold", "is_kept"]
    assert rows(reports.stream_wallet_positions(spark, small), cols) == \
        rows(reports.wallet_positions(spark, small), cols)


def test_stream_hourly_claims_equal_nonzero_hours(spark, small):
    batch = reports.hourly_claims(spark, small).filter(F.col("claims") > 0)
    cols = ["campaign_id", "hour", "claims", "raw_claimed"]
    assert rows(reports.stream_hourly_claims(spark, small), cols) == rows(batch, cols)


def test_stream_gas_windows_match_a_direct_count(spark, small):
    out = {(r["chain"], r["window_start"]): r for r in reports.stream_gas_windows(spark, small).collect()}
    txs = reports.Workspace(spark, small).transactions
    win = txs.groupBy("chain", F.window("block_timestamp", "10 minutes").start.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("from_address").alias("s"))
    expected = {(r["chain"], r["w"]): (r["n"], r["s"]) for r in win.collect()}
    assert {k: (v["tx_count"], v["signers"]) for k, v in out.items()} == expected


def _load_batches(spark, root, table, folder, parts=3):
    """Write ``table`` as files split by load time, each one a later micro-batch."""
    raw = read_table(spark, root, table)
    cuts = raw.select(F.percentile_approx(
        "inserted_timestamp", [i / parts for i in range(1, parts)])).collect()[0][0]
    bounds = [None, *cuts, None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("inserted_timestamp") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("inserted_timestamp") < F.lit(bounds[i + 1]))
        raw.filter(cond).write.parquet(f"{folder}/part{i}")
    return f"{folder}/*"


def test_streams_over_load_batches_equal_batch_reports(spark, test_data, tmp_path):
    # The odd tables hold reloads that move a transfer or a transaction to
    # another day; loading them later must move the stream results too.
    root = f"{test_data}/odd"
    campaigns = reports.Workspace(spark, root).campaigns
    transfers = _load_batches(spark, root, "token_transfers", str(tmp_path / "tt"))
    hourly = streams.stream_hourly_claims(spark, transfers, campaigns, str(tmp_path / "hourly"),
                                          max_files=1)
    cols = ["campaign_id", "hour", "claims", "raw_claimed"]
    expected = reports.hourly_claims(spark, root).filter(F.col("claims") > 0)
    assert rows(hourly, cols) == rows(expected, cols)

    positions = streams.stream_wallet_positions(spark, transfers, campaigns, str(tmp_path / "pos"),
                                                max_files=1)
    cols = ["campaign_id", "wallet", "received", "sent", "sent_capped", "is_sold", "is_kept"]
    assert rows(positions, cols) == rows(reports.wallet_positions(spark, root), cols)

    txs = _load_batches(spark, root, "chain_transactions", str(tmp_path / "tx"))
    windows = streams.stream_gas_windows(spark, txs, str(tmp_path / "gas"), max_files=1)
    clean_txs = reports.Workspace(spark, root).transactions
    win = clean_txs.groupBy("chain", F.window("block_timestamp", "10 minutes").start.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("from_address").alias("s"))
    assert rows(windows, ["chain", "window_start", "tx_count", "signers"]) == rows(win)


BACKLOG_JOBS = {
    "stream_gas_windows": "chain_transactions",
    "stream_price_jumps": "token_prices",
    "stream_wallet_positions": "token_transfers",
    "stream_transfer_ingest": "token_transfers",
    "stream_hourly_claims": "token_transfers",
}


@pytest.mark.parametrize("job", BACKLOG_JOBS)
def test_a_backlog_of_files_is_one_batch(spark, test_data, tmp_path, job):
    """Stored partitions are written once for all waiting files, not once a file."""
    root = f"{test_data}/sf0.001"
    source = str(tmp_path / "files")
    read_table(spark, root, BACKLOG_JOBS[job]).repartition(3).write.parquet(source)
    given = [reports.Workspace(spark, root).campaigns] if job in (
        "stream_hourly_claims", "stream_wallet_positions") else []
    getattr(streams, job)(spark, source, *given, str(tmp_path / "job"))
    assert [f.name for f in (tmp_path / "job/checkpoint/commits").glob("[0-9]*")] == ["0"]


def test_streams_follow_a_reload_that_moves_a_row(spark, test_data, tmp_path):
    root = f"{test_data}/sf0.001"
    w = reports.Workspace(spark, root)
    campaigns = w.campaigns
    raw = read_table(spark, root, "token_transfers")
    dim = campaigns.frame.select("chain", "token", "distributor").first()
    claim = raw.filter((F.col("chain") == dim["chain"])
                       & (F.lower("contract_address") == dim["token"])
                       & (F.lower("from_address") == dim["distributor"])).orderBy("tx_hash").limit(1)
    # Made-up reload: the claim loads again a day later, moved to the next day
    # and to another receiver, so its old day and old wallet must be recomputed.
    reload = claim.withColumn("block_timestamp", F.col("block_timestamp") + F.expr("INTERVAL 1 DAY")) \
        .withColumn("to_address", F.lit("0x" + "ab" * 20)) \
        .withColumn("inserted_timestamp", F.col("inserted_timestamp") + F.expr("INTERVAL 400 DAYS"))
    src = tmp_path / "tt"
    raw.write.parquet(str(src / "part1"))
    hourly_dir, pos_dir = str(tmp_path / "hourly"), str(tmp_path / "pos")
    streams.stream_hourly_claims(spark, str(src / "*"), campaigns, hourly_dir)
    streams.stream_wallet_positions(spark, str(src / "*"), campaigns, pos_dir)
    reload.write.parquet(str(src / "part2"))
    hourly = streams.stream_hourly_claims(spark, str(src / "*"), campaigns, hourly_dir)
    positions = streams.stream_wallet_positions(spark, str(src / "*"), campaigns, pos_dir)
    both = clean.clean_transfers(raw.unionByName(reload))
    cols = ["campaign_id", "hour", "claims", "raw_claimed"]
    expected = cohort_reports.hourly_claims(both, campaigns).filter(F.col("claims") > 0)
    assert rows(hourly, cols) == rows(expected, cols)
    cols = ["campaign_id", "wallet", "received", "sent", "sent_capped", "is_sold", "is_kept"]
    assert rows(positions, cols) == rows(curated.wallet_positions(both, campaigns), cols)

    # Made-up reload: the same claim loads once more, now outside every period.
    last = reload.withColumn("block_timestamp", F.lit("2031-01-01").cast("timestamp")) \
        .withColumn("inserted_timestamp", F.col("inserted_timestamp") + F.expr("INTERVAL 1 DAY"))
    last.write.parquet(str(src / "part3"))
    positions = streams.stream_wallet_positions(spark, str(src / "*"), campaigns, pos_dir)
    both = clean.clean_transfers(raw.unionByName(reload).unionByName(last))
    assert rows(positions, cols) == rows(curated.wallet_positions(both, campaigns), cols)

    raw_tx = read_table(spark, root, "chain_transactions")
    one = raw_tx.orderBy("tx_hash").limit(1)
    # Made-up reload of one transaction, a day later.
    moved = one.withColumn("block_timestamp", F.col("block_timestamp") + F.expr("INTERVAL 1 DAY")) \
        .withColumn("inserted_timestamp", F.col("inserted_timestamp") + F.expr("INTERVAL 400 DAYS"))
    src_tx, gas_dir = tmp_path / "tx", str(tmp_path / "gas")
    raw_tx.write.parquet(str(src_tx / "part1"))
    streams.stream_gas_windows(spark, str(src_tx / "*"), gas_dir)
    moved.write.parquet(str(src_tx / "part2"))
    windows = streams.stream_gas_windows(spark, str(src_tx / "*"), gas_dir)
    txs = clean.clean_transactions(raw_tx.unionByName(moved))
    win = txs.groupBy("chain", F.window("block_timestamp", "10 minutes").start.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("from_address").alias("s"))
    assert rows(windows, ["chain", "window_start", "tx_count", "signers"]) == rows(win)


def test_approx_daily_signers_within_bounds(spark, test_data):
    root = f"{test_data}/sf0.01"
    got = {(r["chain"], r["day"]): (r["signers"], r["token_senders"])
           for r in reports.approx_daily_signers(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = {}
    for table, pos in (("chain_transactions", 0), ("token_transfers", 1)):
        for chain, day, n in con.execute(
                f"SELECT chain, CAST(timezone('UTC', block_timestamp) AS DATE), "
                f"count(DISTINCT lower(from_address)) FROM '{root}/{table}.parquet' GROUP BY ALL").fetchall():
            exact.setdefault((chain, day), [0, 0])[pos] = n
    assert set(got) == set(exact)
    for key, (a, b) in got.items():
        for est, true in ((a, exact[key][0]), (b, exact[key][1])):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_approx_claim_quantiles_are_received_amounts_near_their_rank(spark, small):
    quant = reports.approx_claim_quantiles(spark, small).collect()
    positions = reports.wallet_positions(spark, small).collect()
    amounts = defaultdict(list)
    for p in positions:
        amounts[p["campaign_id"]].append(float(p["received"]) / 1e18)
    for q in quant:
        values = sorted(amounts[q["campaign_id"]])
        n = len(values)
        slack = max(1.0, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, q["value"], rel_tol=1e-12)]
        assert ranks, "value must be an actual received amount"
        assert any(abs(r - q["q"] * n) <= slack + 1 for r in ranks)


def test_hops_equal_breadth_first_search(spark, small):
    got = {(r["campaign_id"], r["wallet"]): r["hops"]
           for r in reports.hops_from_distributor(spark, small).collect()}
    w = reports.Workspace(spark, small)
    camps = {r["campaign_id"]: r for r in w.campaigns.frame.collect()}
    trans = w.transfers.collect()
    expected = {}
    for cid, c in camps.items():
        adj = defaultdict(set)
        for t in trans:
            if (t["chain"] == c["chain"] and t["contract_address"] == c["token"]
                    and t["to_address"] is not None
                    and c["claim_start"] <= t["block_timestamp"] <= c["observe_end"]):
                adj[t["from_address"]].add(t["to_address"])
        seen = {c["distributor"]: 0}
        queue = deque([c["distributor"]])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    queue.append(v)
        for node, h in seen.items():
            if node != c["distributor"]:
                expected[(cid, node)] = h
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_destination_hops_value_equals_brute_force(spark, test_data, scale):
    root = f"{test_data}/{scale}"
    got = {(r["campaign_id"], r["hops"]): tuple(r)[2:]
           for r in reports.destination_hops_value(spark, root).collect()}
    w = reports.Workspace(spark, root)
    camps = {r["campaign_id"]: r for r in w.campaigns.frame.collect()}
    trans = w.transfers.collect()
    expected = {}
    for cid, c in camps.items():
        window = [t for t in trans
                  if t["chain"] == c["chain"] and t["contract_address"] == c["token"]
                  and c["claim_start"] <= t["block_timestamp"] <= c["observe_end"]]
        adj = defaultdict(set)
        for t in window:
            if t["to_address"] is not None:
                adj[t["from_address"]].add(t["to_address"])
        seen = {c["distributor"]: 0}
        queue = deque([c["distributor"]])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    queue.append(v)
        per_hop = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
        for node, h in seen.items():
            if node != c["distributor"]:
                per_hop[h][0] += 1
        for t in window:
            to, src = t["to_address"], t["from_address"]
            if to is not None and to in seen and to != c["distributor"]:
                per_hop[seen[to]][1] += t["raw_amount"]
            if src == to or src == c["distributor"] or src not in seen:
                continue
            h, amount = seen[src], t["raw_amount"]
            per_hop[h][2] += amount
            if to is None:
                per_hop[h][5] += amount
            elif seen[to] > h:
                per_hop[h][3] += amount
            else:
                per_hop[h][4] += amount
        for h, v in per_hop.items():
            expected[(cid, h)] = tuple(v)
    assert got == expected
    assert any(v[2] > 0 for v in expected.values())


def test_pagerank_sums_to_one_and_ranks_are_a_permutation(spark, small):
    out = reports.wallet_flow_rank(spark, small).collect()
    by = defaultdict(list)
    for r in out:
        by[r["campaign_id"]].append(r)
    for items in by.values():
        assert sum(r["score"] for r in items) == pytest.approx(1.0, abs=1e-9)
        assert sorted(r["rank"] for r in items) == list(range(1, len(items) + 1))
        ordered = sorted(items, key=lambda r: (-r["score"], r["wallet"]))
        assert [r["rank"] for r in ordered] == list(range(1, len(items) + 1))


def test_stream_price_jumps_over_late_and_repeated_batches(spark, small, tmp_path):
    raw = read_table(spark, small, "token_prices")
    src = tmp_path / "feed"
    cut_lo, cut_hi = raw.select(F.percentile_approx("minute", [0.4, 0.7])).collect()[0][0]
    middle = (F.col("minute") >= F.lit(cut_lo)) & (F.col("minute") < F.lit(cut_hi))
    # Quotes arrive out of order: the middle of the feed loads last, and the
    # whole feed is then loaded again, so every minute gets a repeated quote.
    raw.filter(~middle).write.parquet(str(src / "part1"))
    folder = str(tmp_path / "job")
    streams.stream_price_jumps(spark, str(src / "*"), folder)
    raw.filter(middle).write.parquet(str(src / "part2"))
    raw.write.parquet(str(src / "part3"))
    got = rows(streams.stream_price_jumps(spark, str(src / "*"), folder, max_files=1),
               ["chain", "token", "minute", "prev_minute"])
    expected = rows(streams.price_jumps(clean.feed_quotes(raw.unionByName(raw))),
                    ["chain", "token", "minute", "prev_minute"])
    assert got == expected
    assert len(expected) > 0


def test_stream_price_jumps_match_a_direct_scan(spark, small):
    got = rows(reports.stream_price_jumps(spark, small), ["chain", "token", "minute", "prev_minute"])
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    expected = con.execute(f"""
        WITH m AS (SELECT blockchain AS chain, '0x' || lower(hex(contract_address)) AS token,
                          timezone('UTC', minute) AS minute, avg(price) AS price
                   FROM '{small}/token_prices.parquet' GROUP BY ALL),
        l AS (SELECT *, lag(minute) OVER w AS prev_minute, lag(price) OVER w AS prev_price FROM m
              WINDOW w AS (PARTITION BY chain, token ORDER BY minute))
        SELECT chain, token, minute, prev_minute FROM l
        WHERE prev_minute IS NOT NULL AND abs(price / prev_price - 1) >= 0.2
        ORDER BY ALL""").fetchall()
    assert got == sorted(tuple(r) for r in expected)


def test_approx_gas_quantiles_near_their_rank(spark, small):
    out = reports.approx_gas_quantiles(spark, small).collect()
    txs = reports.Workspace(spark, small).transactions.filter(
        F.col("effective_gas_price").isNotNull()).select(
        "chain", F.to_date("block_timestamp").alias("d"),
        (F.col("effective_gas_price").cast("double") / 1e9).alias("g")).collect()
    days = defaultdict(list)
    for r in txs:
        days[(r["chain"], r["d"])].append(r["g"])
    for r in out:
        values = sorted(days[(r["chain"], r["tx_date"])])
        n = len(values)
        assert r["tx_count"] == n
        for q, v in ((0.5, r["median_gwei"]), (0.9, r["p90_gwei"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= max(1.0, 0.01 * n) + 1 for k in ranks)


def test_clusters_equal_union_find(spark, small):
    got = {(r["campaign_id"], r["wallet"]): (r["cluster_id"], r["cluster_size"])
           for r in reports.cohort_transfer_clusters(spark, small).collect()}
    w = reports.Workspace(spark, small)
    camps = {r["campaign_id"]: r for r in w.campaigns.frame.collect()}
    members = defaultdict(set)
    for r in reports.wallet_positions(spark, small).collect():
        members[r["campaign_id"]].add(r["wallet"])
    trans = w.transfers.collect()
    expected = {}
    for cid, c in camps.items():
        parent = {m: m for m in members[cid] - {c["distributor"]}}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        low = c["claim_start"].timestamp() - 30 * 86400
        for t in trans:
            a, b = t["from_address"], t["to_address"]
            if (t["chain"] == c["chain"] and a in parent and b in parent and a != b
                    and low <= t["block_timestamp"].timestamp() <= c["observe_end"].timestamp()):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        groups = defaultdict(list)
        for m in parent:
            groups[find(m)].append(m)
        for g in groups.values():
            if len(g) >= 2:
                for m in g:
                    expected[(cid, m)] = (min(g), len(g))
    assert got == expected


def test_seller_features_ignore_rows_after_the_first_week(spark, small):
    from dropsight.plans.wallet_models import seller_features

    w = reports.Workspace(spark, small)
    full = seller_features(w.transfers, w.transactions, w.campaigns)
    cut_at = full.select(F.percentile_approx("horizon", 0.5)).collect()[0][0]
    limit = F.lit(cut_at)
    cut = seller_features(w.transfers.filter(F.col("block_timestamp") < limit),
                          w.transactions.filter(F.col("block_timestamp") < limit), w.campaigns)
    cols = ["campaign_id", "wallet", "first_claim", "horizon", "log_received", "claims",
            "sent_share_7d", "sends_7d", "destinations_7d", "hours_to_first_send_7d", "txs_7d",
            "fee_eth_7d"]
    settled = full.filter(F.col("horizon") <= limit)
    assert settled.count() > 0
    a = rows(settled, cols)
    b = rows(cut.join(settled.select("campaign_id", "wallet"), ["campaign_id", "wallet"], "left_semi"),
             cols)
    assert a == b


def test_seller_features_tell_large_shares_apart(spark, small):
    from dropsight.plans.wallet_models import seller_features

    w = reports.Workspace(spark, small)
    givers = [r[0] for r in w.campaigns.frame.select("distributor").distinct().collect()]

    def largest(factor: int) -> float:
        sent = F.when(F.col("from_address").isin(givers), F.col("raw_amount")).otherwise(
            (F.col("raw_amount") * factor).cast("decimal(38,0)"))
        return seller_features(w.transfers.withColumn("raw_amount", sent), w.transactions, w.campaigns) \
            .agg(F.max("sent_share_7d")).first()[0]
    assert largest(1000) > largest(100)


def test_refresh_publishes_the_direct_reports(spark, small, tmp_path):
    out = str(tmp_path / "dashboards")
    counts = {r["report"]: r["row_count"]
              for r in refresh.refresh_airdrop_reports(spark, small, out).collect()}
    assert len(counts) == 14
    # Each source's positions are computed once for its two summaries.
    assert len(list((tmp_path / "dashboards").glob("runs/*/positions/*"))) == 3
    for name, n in counts.items():
        published = refresh.published_report(spark, out, name)
        direct = getattr(reports, name)(spark, small)
        assert published.count() == n
        assert rows(published, direct.columns) == rows(direct)


def test_saved_model_ignores_rows_after_the_first_week(spark, small, tmp_path):
    from dropsight.plans.wallet_models import score_sellers, seller_prediction

    w = reports.Workspace(spark, small)
    path = str(tmp_path / "model")
    fitted = seller_prediction(w.transfers, w.transactions, w.campaigns, model_path=path)
    again = {tuple(r)[:2]: r["score"] for r in score_sellers(
        w.transfers, w.transactions, w.campaigns, path).collect()}
    for r in fitted.scores.collect():
        assert abs(again[r["campaign_id"], r["wallet"]] - r["score"]) < 1e-12
    last = w.transfers.agg(F.max("block_timestamp")).collect()[0][0]
    early = {tuple(r)[:2]: r["first_claim"] for r in reports.time_to_first_sale(spark, small)
             .select("campaign_id", "wallet", "first_claim").collect()}
    horizon = min(early.values()) + timedelta(days=7)
    assert horizon < last
    cut = {tuple(r)[:2]: r["score"] for r in score_sellers(
        w.transfers.where(F.col("block_timestamp") < horizon),
        w.transactions.where(F.col("block_timestamp") < horizon), w.campaigns, path).collect()}
    first = [key for key, claim in early.items() if claim + timedelta(days=7) <= horizon]
    assert first and all(abs(cut[key] - again[key]) < 1e-12 for key in first)
