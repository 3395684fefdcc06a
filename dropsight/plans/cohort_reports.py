"""Recipient-level reports on the curated transfers.

All of them start from the direct claim cohort (receivers of the campaign
token from its distributor in the claim period, distributor included,
NULL receivers left out) and look at how recipients moved the token.

Per-wallet sends are aggregated before they meet the cohort wherever the
measure allows it, and top-k rankings rely on Spark's partial per-group
limit, so a campaign's whole cohort is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from dropsight.campaigns import CampaignSet
from dropsight.functions.addresses import ZERO_ADDRESS
from dropsight.functions.numbers import at_least_share, pct, to_units
from dropsight.operators.cohort import campaign_token_rows, classify_positions, direct_positions
from dropsight.operators.sequence import running_number, with_previous

BASE = DecimalType(38, 0)


def cohort(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Non-NULL claim recipients with received, first and last claim, and sends."""
    return direct_positions(transfers, campaigns, keep_null_receiver=False)


def observed_sends(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Transfers of each campaign token inside its observation period."""
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "observe")
    return rows.filter(F.col("block_timestamp").between(F.col("observe_start"),
                                                        F.col("observe_end")))


def sends_by_time(sends: DataFrame) -> DataFrame:
    """Sends of one wallet at one time as one row, so busy wallets shrink before joins."""
    return sends.groupBy("campaign_id", F.col("from_address").alias("wallet"), "block_timestamp") \
        .agg(F.count("*").alias("sends"), F.sum("raw_amount").cast(BASE).alias("raw_sent"))


def time_to_first_sale(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per recipient: hours from its first claim to its first send of the token after it."""
    members = cohort(transfers, campaigns).select("campaign_id", "wallet", "first_claim")
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim", "observe")
    sends = sends_by_time(rows.filter(F.col("block_timestamp") <= F.col("observe_end")))
    after = sends.join(members, ["campaign_id", "wallet"], "inner") \
        .filter(F.col("block_timestamp") >= F.col("first_claim")) \
        .groupBy("campaign_id", "wallet").agg(F.min("block_timestamp").alias("first_send"))
    out = members.join(after, ["campaign_id", "wallet"], "left")
    hours = (F.unix_micros("first_send") - F.unix_micros("first_claim")) / F.lit(3.6e9)
    return out.select("campaign_id", "wallet", "first_claim", "first_send",
                      hours.alias("hours_to_first_send"))


def retention_curve(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and observation day: cumulative sold-out wallets and capped tokens sent.

    Sends are summed per (wallet, day); a wallet's cumulative sum over its own
    send days gives the day it first sold out and its capped increments, and
    per-(campaign, day) totals are then accumulated over a filled calendar.
    """
    members = classify_positions(cohort(transfers, campaigns), campaigns)
    members = members.select("campaign_id", "wallet", "received", "sold_at")
    daily = observed_sends(transfers, campaigns).groupBy(
        "campaign_id", F.col("from_address").alias("wallet"),
        F.to_date("block_timestamp").alias("day")).agg(F.sum("raw_amount").alias("sent_day"))
    daily = daily.join(members, ["campaign_id", "wallet"], "inner")
    w = (Window.partitionBy("campaign_id", "wallet").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = daily.withColumn("cum", F.sum("sent_day").over(w))
    cum = cum.select(
        "campaign_id", "wallet", "day",
        (F.least("cum", "received") - F.least(F.col("cum") - F.col("sent_day"), F.col("received")))
        .alias("inc"),
        at_least_share("cum", "received", "sold_at").alias("sold_now"),
    )
    sold_day = cum.filter("sold_now").groupBy("campaign_id", "wallet").agg(
        F.min("day").alias("sold_day"))
    dim = campaigns.dimension
    start_day = F.to_date(dim["observe_start"])
    zero_sold = members.filter(at_least_share(F.lit(0).cast(BASE), "received", "sold_at")) \
        .join(dim.select("campaign_id", start_day.alias("sold_day")), "campaign_id") \
        .select("campaign_id", "wallet", "sold_day")
    first_sold = zero_sold.unionByName(sold_day).groupBy("campaign_id", "wallet") \
        .agg(F.min("sold_day").alias("day"))
    new_sold = first_sold.groupBy("campaign_id", "day").agg(F.count(F.lit(1)).alias("new_sold"))
    incs = cum.groupBy("campaign_id", "day").agg(F.sum("inc").alias("inc"))
    totals = members.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_wallets"), F.sum("received").alias("total_received"))
    calendar = dim.select(
        "campaign_id",
        F.explode(F.sequence(F.to_date("observe_start"), F.to_date("observe_end"))).alias("day"))
    grid = calendar.join(new_sold, ["campaign_id", "day"], "left") \
        .join(incs, ["campaign_id", "day"], "left") \
        .join(totals, "campaign_id", "left")
    wc = (Window.partitionBy("campaign_id").orderBy("day")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grid = grid.select(
        "campaign_id", "day",
        F.coalesce("total_wallets", F.lit(0).cast("bigint")).alias("total_wallets"),
        F.sum(F.coalesce("new_sold", F.lit(0).cast("bigint"))).over(wc).alias("sold_wallets"),
        F.sum(F.coalesce("inc", F.lit(0).cast(BASE))).over(wc).cast(BASE).alias("tokens_sent"),
        "total_received",
    )
    return grid.select(
        "campaign_id", "day", "total_wallets", F.col("sold_wallets").cast("bigint"),
        pct("sold_wallets", "total_wallets").alias("pct_wallets_sold"),
        "tokens_sent",
        pct("tokens_sent", "total_received").alias("pct_tokens_sold"),
    )


def claim_size_histogram(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Recipients and receipts per decade bucket floor(log10(tokens)), exact.

    For a positive integer amount, floor(log10(amount / 10^d)) is its digit
    count minus one minus d, so the bucket comes from the decimal text.
    """
    members = cohort(transfers, campaigns).join(
        campaigns.dimension.select("campaign_id", "decimals"), "campaign_id")
    digits = F.length(F.col("received").cast("string"))
    bucket = F.when(F.col("received") > 0, digits - 1 - F.col("decimals")).cast(IntegerType())
    return members.groupBy("campaign_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("wallets"), F.sum("received").cast(BASE).alias("received"))


def retention_by_claim_size(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and decade bucket of tokens received: sold and kept wallets.

    Buckets are those of ``claim_size_histogram`` (NULL for a zero receipt);
    sold and kept are the wallet behaviour classes.  Receipts and capped sends
    are summed in base units, so large and small recipients can be compared
    by how many of them sold and how much of their tokens left.
    """
    members = classify_positions(cohort(transfers, campaigns), campaigns)
    digits = F.length(F.col("received").cast("string"))
    bucket = F.when(F.col("received") > 0, digits - 1 - F.col("decimals")).cast(IntegerType())
    out = members.groupBy("campaign_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("wallets"),
        F.count_if(F.col("is_sold")).alias("sold_wallets"),
        F.count_if(F.col("is_kept")).alias("kept_wallets"),
        F.sum("received").cast(BASE).alias("received"),
        F.sum("sent_capped").cast(BASE).alias("sent_capped"))
    return out.select(
        "campaign_id", "bucket", "wallets", "sold_wallets", "kept_wallets", "received",
        "sent_capped", pct("sold_wallets", "wallets").alias("pct_sold"),
        pct("kept_wallets", "wallets").alias("pct_kept"))


def hourly_claims(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and claim-period hour (zero-filled): claims, recipients, amount, cumulative."""
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim")
    claims = rows.filter((F.col("from_address") == F.col("distributor"))
                         & F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end")))
    hour = F.date_trunc("hour", "block_timestamp")
    per_hour = claims.groupBy("campaign_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("to_address").alias("recipients"),
        F.sum("raw_amount").alias("raw_claimed"))
    firsts = claims.filter(F.col("to_address").isNotNull()).groupBy("campaign_id", "to_address") \
        .agg(F.min(hour).alias("hour")).groupBy("campaign_id", "hour") \
        .agg(F.count(F.lit(1)).alias("new_recipients"))
    dim = campaigns.dimension
    calendar = dim.select("campaign_id", F.explode(F.sequence(
        F.date_trunc("hour", "claim_start"), F.date_trunc("hour", "claim_end"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    grid = calendar.join(per_hour, ["campaign_id", "hour"], "left") \
        .join(firsts, ["campaign_id", "hour"], "left")
    wc = (Window.partitionBy("campaign_id").orderBy("hour")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grid.select(
        "campaign_id", "hour",
        F.coalesce("claims", F.lit(0).cast("bigint")).alias("claims"),
        F.coalesce("recipients", F.lit(0).cast("bigint")).alias("recipients"),
        F.coalesce("raw_claimed", F.lit(0).cast(BASE)).cast(BASE).alias("raw_claimed"),
        F.sum(F.coalesce("new_recipients", F.lit(0).cast("bigint"))).over(wc).cast("bigint")
        .alias("cumulative_recipients"),
    )


def cohort_net_balances(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per recipient: inflow, outflow and net of the token up to the end of observation.

    One pass: each transfer up to observe_end emits an inflow entry for its
    receiver, an outflow entry for its sender and a membership mark when it
    is a claim; a single group-by sums them.
    """
    dim = campaigns.dimension.withColumnRenamed("chain", "_cc")
    lo_hi = campaigns.envelope("observe")
    pruned = transfers.filter(campaigns.chain_filter("chain")
                              & (F.col("block_timestamp") <= F.lit(lo_hi[1]).cast("timestamp")))
    rows = pruned.join(dim, (F.col("chain") == F.col("_cc"))
                       & (F.col("contract_address") == F.col("token")))
    rows = rows.filter(F.col("block_timestamp") <= F.col("observe_end"))
    is_claim = (F.col("from_address") == F.col("distributor")) & F.col("block_timestamp").between(
        F.col("claim_start"), F.col("claim_end"))
    zero = F.lit(0).cast(BASE)
    entries = F.array(
        F.struct(F.col("to_address").alias("wallet"), F.col("raw_amount").alias("inflow"),
                 zero.alias("outflow"), is_claim.cast("int").alias("member")),
        F.struct(F.col("from_address").alias("wallet"), zero.alias("inflow"),
                 F.col("raw_amount").alias("outflow"), F.lit(0).alias("member")),
    )
    sums = rows.select("campaign_id", F.inline(entries)).filter(F.col("wallet").isNotNull()) \
        .groupBy("campaign_id", "wallet").agg(
            F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"),
            F.max("member").alias("member"))
    return sums.filter(F.col("member") == 1).select(
        "campaign_id", "wallet", F.col("inflow").cast(BASE), F.col("outflow").cast(BASE),
        (F.col("inflow") - F.col("outflow")).cast(BASE).alias("net"))


def top_recipients(transfers: DataFrame, campaigns: CampaignSet, k: int = 20) -> DataFrame:
    """Per campaign, the k largest claim recipients with what they sent on."""
    members = cohort(transfers, campaigns)
    w = Window.partitionBy("campaign_id").orderBy(F.col("received").desc(), F.col("wallet"))
    ranked = members.select("campaign_id", "wallet", "received", "sent",
                            F.row_number().over(w).alias("rank")).filter(F.col("rank") <= k)
    totals = members.groupBy("campaign_id").agg(F.sum("received").alias("_total"))
    return ranked.join(totals, "campaign_id").select(
        "campaign_id", F.col("rank").cast(IntegerType()), "wallet", "received", "sent",
        pct("received", "_total").alias("share_pct"))


def _cohort_flows(transfers: DataFrame, campaigns: CampaignSet) -> tuple[DataFrame, DataFrame]:
    """Recipients' observation-period sends, pre-aggregated per (sender, receiver)."""
    members = cohort(transfers, campaigns).select("campaign_id", "wallet")
    pairs = observed_sends(transfers, campaigns).groupBy(
        "campaign_id", "distributor", F.col("from_address").alias("wallet"), "to_address").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("raw_amount").alias("raw_sent"))
    flows = pairs.join(members, ["campaign_id", "wallet"], "left_semi")
    return flows, members


def outflow_destinations(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign and destination class: transfers, distinct senders and amount sent."""
    flows, members = _cohort_flows(transfers, campaigns)
    dest = members.select("campaign_id", F.col("wallet").alias("to_address"),
                          F.lit(True).alias("_to_member"))
    tagged = flows.join(dest, ["campaign_id", "to_address"], "left")
    cls = (F.when(F.col("to_address") == F.col("distributor"), "distributor")
           .when(F.col("to_address") == ZERO_ADDRESS, "burn")
           .when(F.col("_to_member"), "recipient")
           .when(F.col("to_address").isNull(), "unknown")
           .otherwise("other"))
    return tagged.groupBy("campaign_id", cls.alias("destination")).agg(
        F.sum("transfers").cast("bigint").alias("transfers"),
        F.count_distinct("wallet").alias("senders"),
        F.sum("raw_sent").cast(BASE).alias("raw_sent"))


def cohort_destinations_topk(transfers: DataFrame, campaigns: CampaignSet, k: int = 20) -> DataFrame:
    """Per campaign, the k addresses that received most of the token from recipients."""
    flows, _ = _cohort_flows(transfers, campaigns)
    per_dest = flows.filter(F.col("to_address").isNotNull()).groupBy(
        "campaign_id", F.col("to_address").alias("destination")).agg(
        F.sum("raw_sent").alias("_raw"), F.count_distinct("wallet").alias("senders"),
        F.sum("transfers").cast("bigint").alias("transfers"))
    w = Window.partitionBy("campaign_id").orderBy(F.col("_raw").desc(), F.col("destination"))
    ranked = per_dest.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.join(campaigns.dimension.select("campaign_id", "decimals"), "campaign_id").select(
        "campaign_id", F.col("rank").cast(IntegerType()), "destination",
        to_units("_raw", F.col("decimals")).alias("amount"), "senders", "transfers")


def daily_sell_pressure(transfers: DataFrame, quotes: DataFrame,
                        campaigns: CampaignSet) -> DataFrame:
    """Per campaign and observation day (filled): claimed, sent by recipients, mean feed price."""
    dim = campaigns.dimension
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim", "observe")
    day = F.to_date("block_timestamp")
    claimed = rows.filter((F.col("from_address") == F.col("distributor"))
                          & F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end"))) \
        .groupBy("campaign_id", day.alias("day")).agg(F.sum("raw_amount").alias("raw_claimed"))
    members = cohort(transfers, campaigns).select("campaign_id", "wallet")
    sent = observed_sends(transfers, campaigns).groupBy(
        "campaign_id", F.col("from_address").alias("wallet"), day.alias("day")).agg(
        F.sum("raw_amount").alias("raw_sent")) \
        .join(members, ["campaign_id", "wallet"], "left_semi") \
        .groupBy("campaign_id", "day").agg(F.sum("raw_sent").alias("raw_sent"))
    feed = campaign_token_rows(quotes, campaigns, "minute", "observe", token_col="token",
                               pad_days=1) \
        .groupBy("campaign_id", F.to_date("minute").alias("day")).agg(
            F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("quotes"))
    calendar = dim.select("campaign_id", F.explode(F.sequence(
        F.to_date("observe_start"), F.to_date("observe_end"))).alias("day"))
    grid = calendar.join(claimed, ["campaign_id", "day"], "left") \
        .join(sent, ["campaign_id", "day"], "left").join(feed, ["campaign_id", "day"], "left")
    zero = F.lit(0).cast(BASE)
    return grid.select(
        "campaign_id", "day",
        F.coalesce("raw_claimed", zero).cast(BASE).alias("raw_claimed"),
        F.coalesce("raw_sent", zero).cast(BASE).alias("raw_sent"),
        "mean_price",
        F.coalesce("quotes", F.lit(0).cast("bigint")).alias("quotes"),
    )


def hourly_sell_price_impact(transfers: DataFrame, quotes: DataFrame,
                             campaigns: CampaignSet) -> DataFrame:
    """Per campaign and observation hour (filled): recipients' sends beside the price move.

    ``raw_sent`` and ``senders`` cover sends of the token by claim recipients
    inside [observe_start, observe_end]; ``mean_price`` is the mean of the
    campaign feed's quotes in the hour and ``next_mean_price`` that of the
    following hour (which may lie just past observe_end); ``price_change`` is
    next over current minus one, NULL when either mean is missing or the
    current one is zero.  Sends are reduced per (wallet, hour) before the
    cohort semi-join, and quotes per hour before they meet the calendar.
    """
    dim = campaigns.dimension
    hour = F.date_trunc("hour", "block_timestamp")
    members = cohort(transfers, campaigns).select("campaign_id", "wallet")
    sent = observed_sends(transfers, campaigns).groupBy(
        "campaign_id", F.col("from_address").alias("wallet"), hour.alias("hour")).agg(
        F.sum("raw_amount").alias("_sent")) \
        .join(members, ["campaign_id", "wallet"], "left_semi") \
        .groupBy("campaign_id", "hour").agg(F.sum("_sent").alias("raw_sent"),
                                            F.count(F.lit(1)).alias("senders"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    feed = campaign_token_rows(quotes, campaigns, "minute", "observe", token_col="token",
                               pad_days=1)
    feed = feed.filter(F.col("minute").between(
        F.date_trunc("hour", "observe_start"),
        F.date_trunc("hour", "observe_end") + F.expr("INTERVAL 2 HOURS") - F.expr("INTERVAL 1 MINUTE"))) \
        .groupBy("campaign_id", F.date_trunc("hour", "minute").alias("hour")) \
        .agg(F.avg("price").alias("mean_price"))
    following = feed.select("campaign_id", (F.col("hour") - one_hour).alias("hour"),
                            F.col("mean_price").alias("next_mean_price"))
    calendar = dim.select("campaign_id", F.explode(F.sequence(
        F.date_trunc("hour", "observe_start"), F.date_trunc("hour", "observe_end"),
        one_hour)).alias("hour"))
    grid = calendar.join(sent, ["campaign_id", "hour"], "left") \
        .join(feed, ["campaign_id", "hour"], "left") \
        .join(following, ["campaign_id", "hour"], "left")
    change = F.try_divide(F.col("next_mean_price"), F.col("mean_price")) - F.lit(1.0)
    return grid.select(
        "campaign_id", "hour",
        F.coalesce("raw_sent", F.lit(0).cast(BASE)).cast(BASE).alias("raw_sent"),
        F.coalesce("senders", F.lit(0).cast("bigint")).alias("senders"),
        "mean_price", "next_mean_price",
        F.when(F.col("mean_price") != 0, change).alias("price_change"))


def recipient_send_sessions(transfers: DataFrame, campaigns: CampaignSet,
                            quiet_minutes: int = 30) -> DataFrame:
    """Per recipient, bursts of sends separated by more than ``quiet_minutes``.

    The previous send and the running session number are computed per
    (wallet, day) and carried across days (:mod:`dropsight.operators.sequence`),
    so a wallet with a huge number of sends is spread over many tasks.
    """
    members = cohort(transfers, campaigns).select("campaign_id", "wallet")
    sends = sends_by_time(observed_sends(transfers, campaigns)).join(
        members, ["campaign_id", "wallet"], "left_semi")
    keys = ["campaign_id", "wallet"]
    prev = with_previous(sends, keys, "block_timestamp", [])
    gap = F.unix_micros("block_timestamp") - F.unix_micros("prev_block_timestamp")
    starts = prev.withColumn(
        "_start", F.col("prev_block_timestamp").isNull() | (gap > F.lit(quiet_minutes * 60_000_000)))
    numbered = running_number(starts.drop("prev_block_timestamp"), keys, "block_timestamp",
                              "_start", "session_no")
    return numbered.groupBy("campaign_id", "wallet", "session_no").agg(
        F.min("block_timestamp").alias("session_start"),
        F.max("block_timestamp").alias("session_end"),
        F.sum("sends").alias("sends"),
        F.sum("raw_sent").cast(BASE).alias("raw_sent"),
    ).select("campaign_id", "wallet", F.col("session_no").cast(IntegerType()), "session_start",
             "session_end", "sends", "raw_sent")


def early_senders(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Recipients who sent the token in [observe_start, first_claim)."""
    members = cohort(transfers, campaigns).select("campaign_id", "wallet", "first_claim")
    sends = sends_by_time(observed_sends(transfers, campaigns))
    before = sends.join(members, ["campaign_id", "wallet"], "inner") \
        .filter(F.col("block_timestamp") < F.col("first_claim"))
    out = before.groupBy("campaign_id", "wallet", "first_claim").agg(
        F.min("block_timestamp").alias("first_send"), F.sum("sends").alias("sends"),
        F.sum("raw_sent").cast(BASE).alias("sent_before_claim"))
    return out.filter(F.col("sent_before_claim") > 0).select(
        "campaign_id", "wallet", "first_claim", "first_send", "sends", "sent_before_claim")


def claim_anomalies(transfers: DataFrame, campaigns: CampaignSet, margin_days: int = 7) -> DataFrame:
    """Distributor sends near the claim period that a clean analysis should question."""
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim",
                               pad_days=margin_days)
    margin = F.expr(f"INTERVAL {margin_days} DAYS")
    near = rows.filter((F.col("from_address") == F.col("distributor"))
                       & F.col("block_timestamp").between(F.col("claim_start") - margin,
                                                          F.col("claim_end") + margin))
    issues = F.array_compact(F.array(
        F.when(F.col("raw_amount") == 0, F.lit("zero_amount")),
        F.when(F.col("to_address") == F.col("distributor"), F.lit("self_transfer")),
        F.when(F.col("to_address").isNull(), F.lit("null_recipient")),
        F.when(~F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end")),
               F.lit("outside_window")),
    ))
    return near.select("campaign_id", "tx_hash", "event_index", "block_timestamp", "to_address",
                       "raw_amount", F.explode(issues).alias("issue"))


CLAIM_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_claim_quantiles(transfers: DataFrame, campaigns: CampaignSet,
                           quantiles: tuple[float, ...] = CLAIM_QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Per campaign and q: an approximate quantile of the tokens each recipient received.

    ``percentile_approx`` keeps a bounded quantile sketch per campaign and
    task and returns actual received amounts, with rank error about
    1 / ``accuracy``.
    """
    members = cohort(transfers, campaigns).join(
        campaigns.dimension.select("campaign_id", "decimals"), "campaign_id")
    tokens = to_units("received", F.col("decimals"))
    q = members.groupBy("campaign_id").agg(
        F.percentile_approx(tokens, list(quantiles), accuracy).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("q"),
                         F.col("_values").alias("value"))
    return q.select("campaign_id", F.inline(pairs)).select("campaign_id", "q", "value")
