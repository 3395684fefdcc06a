"""Price reports: valuation of transfers and checks of the minute feed.

The feed is at most one row per token and minute (plus rare conflicts), so
its size is bounded by the length of the windows, not by the transfer
volume; transfers are reduced to distinct minutes before they meet it
wherever the output allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.operators.cohort import campaign_token_rows
from dropsight.operators.prices import campaign_feed, price_window_rows
from dropsight.operators.sequence import with_previous


def valued_transfers(ledger: DataFrame, quotes: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Campaign-token multichain transfers with every feed quote of their own minute."""
    rows = price_window_rows(ledger, campaigns, "block_time", "contract_address")
    rows = rows.withColumn("minute", F.date_trunc("minute", "block_time"))
    feed = campaign_feed(quotes, campaigns)
    out = rows.join(feed, ["campaign_id", "minute"], "left")
    return out.select(
        "campaign_id", "tx_hash", "event_index", "block_time", "from_address", "amount", "price",
        (F.col("amount") * F.col("price")).alias("amount_usd"))


def nearest_minute_valuation(ledger: DataFrame, quotes: DataFrame, campaigns: CampaignSet,
                             tolerance_minutes: int = 5) -> DataFrame:
    """Value each transfer at the nearest quoted minute within the tolerance.

    Distinct (campaign, minute) pairs of the transfers are expanded to the
    2 * tolerance + 1 candidate minutes and equi-joined with per-minute mean
    quotes; the closest (earlier on a tie) wins, and the choice is joined back
    to the transfers.  The expansion factor is fixed by the tolerance.
    """
    rows = price_window_rows(ledger, campaigns, "block_time", "contract_address")
    rows = rows.withColumn("minute", F.date_trunc("minute", "block_time"))
    tagged_quotes = campaign_token_rows(quotes, campaigns, "minute", "price",
                                        token_col="token", pad_days=1)
    per_minute = tagged_quotes.groupBy("campaign_id", F.col("minute").alias("quote_minute")) \
        .agg(F.avg("price").alias("price"))
    minutes = rows.select("campaign_id", "minute").distinct()
    offsets = F.sequence(F.lit(-tolerance_minutes), F.lit(tolerance_minutes))
    candidates = minutes.select("campaign_id", "minute", F.explode(offsets).alias("_off")) \
        .withColumn("quote_minute", F.col("minute") + F.make_dt_interval(mins=F.col("_off")))
    matched = candidates.join(per_minute, ["campaign_id", "quote_minute"], "inner")
    best = matched.groupBy("campaign_id", "minute").agg(
        F.min_by(F.struct("quote_minute", "price"),
                 F.struct(F.abs("_off"), F.col("_off"))).alias("_best"))
    out = rows.join(best, ["campaign_id", "minute"], "left")
    return out.select(
        "campaign_id", "tx_hash", "event_index", "block_time", "amount",
        F.col("_best.quote_minute").alias("quote_minute"), F.col("_best.price").alias("price"),
        (F.col("amount") * F.col("_best.price")).alias("amount_usd"))


def daily_vwap_price(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and feed-window day: volume-weighted price, open, close and volume."""
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "feed")
    day = F.to_date("block_timestamp")
    rows = rows.filter(day.between(F.col("feed_start"), F.col("feed_end")))
    priced = F.col("amount_usd").isNotNull() & (F.col("amount") > 0)
    implied = F.col("amount_usd") / F.col("amount")
    order = F.struct("block_timestamp", "tx_hash", "event_index")
    return rows.groupBy("campaign_id", day.alias("price_date")).agg(
        F.try_divide(F.sum(F.when(priced, F.col("amount_usd"))),
                     F.sum(F.when(priced, F.col("amount")))).alias("vwap"),
        F.min_by(F.when(priced, implied), F.when(priced, order)).alias("open_price"),
        F.max_by(F.when(priced, implied), F.when(priced, order)).alias("close_price"),
        F.sum(F.when(priced, F.col("amount_usd"))).alias("volume_usd"),
        F.count(F.lit(1)).alias("transfer_count"),
    )


def price_feed_conflicts(quotes: DataFrame) -> DataFrame:
    """Feed minutes with two or more distinct prices for one token."""
    return quotes.groupBy("chain", "token", "minute").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).filter(F.col("distinct_prices") >= 2)


def price_feed_gaps(quotes: DataFrame) -> DataFrame:
    """Every run of missing minutes between a token's first and last quote."""
    minutes = quotes.select("chain", "token", "minute").distinct()
    prev = with_previous(minutes, ["chain", "token"], "minute", [])
    gap = (F.unix_seconds("minute") - F.unix_seconds("prev_minute")) / 60 - 1
    gaps = prev.filter(F.col("prev_minute").isNotNull() & (gap >= 1))
    one = F.expr("INTERVAL 1 MINUTE")
    return gaps.select(
        "chain", "token", (F.col("prev_minute") + one).alias("gap_start"),
        (F.col("minute") - one).alias("gap_end"), gap.cast("bigint").alias("missing_minutes"))


def price_outliers(quotes: DataFrame, window_minutes: int = 60, ratio: float = 3.0) -> DataFrame:
    """Quotes whose price is ``ratio`` times above or below the local median.

    The reference is the median of the token's other quotes within
    ``window_minutes`` on either side, excluding the quote's own minute.  Each
    token is split into day chunks, and quotes within the window of a day
    boundary are copied into the neighbouring chunk as context, so a window
    never needs a whole token in one task.
    """
    span = F.expr(f"INTERVAL {window_minutes} MINUTES")
    day = F.to_date("minute")
    own = quotes.select("chain", "token", "minute", "price", day.alias("_chunk"),
                        F.lit(True).alias("_own"))
    before = own.filter(F.to_date(F.col("minute") + span) > F.col("_chunk")) \
        .withColumn("_chunk", F.date_add("_chunk", 1)).withColumn("_own", F.lit(False))
    after = own.filter(F.to_date(F.col("minute") - span) < F.col("_chunk")) \
        .withColumn("_chunk", F.date_sub("_chunk", 1)).withColumn("_own", F.lit(False))
    rows = own.unionByName(before).unionByName(after)
    # Order by the minute number; the frames [-w, -1] and [1, w] minutes
    # leave out the quote's own minute (and its duplicate quotes) exactly.
    minute_no = F.floor(F.unix_seconds("minute") / 60)
    base = Window.partitionBy("chain", "token", "_chunk").orderBy(minute_no)
    near = rows.select(
        "*",
        F.collect_list("price").over(base.rangeBetween(-window_minutes, -1)).alias("_lo"),
        F.collect_list("price").over(base.rangeBetween(1, window_minutes)).alias("_hi"),
    ).filter("_own")
    # Sort once per quote: the one-element generator keeps the sorted array
    # a real column, so later filters only repeat cheap element lookups.
    near = near.select("chain", "token", "minute", "price",
                       F.inline(F.array(F.struct(F.array_sort(F.concat("_lo", "_hi")).alias("_s")))))
    s = F.col("_s")
    n = F.size(s)
    median = F.when(n % 2 == 1, F.element_at(s, ((n + 1) / 2).cast("int"))).otherwise(
        (F.element_at(s, (n / 2).cast("int")) + F.element_at(s, (n / 2 + 1).cast("int"))) / 2)
    judged = near.select("chain", "token", "minute", "price",
                         F.when(n > 0, median).alias("reference_price"))
    judged = judged.filter(F.col("reference_price").isNotNull()) \
        .withColumn("ratio", F.try_divide("price", "reference_price"))
    return judged.filter((F.col("ratio") >= ratio) | (F.col("ratio") <= 1.0 / ratio))
