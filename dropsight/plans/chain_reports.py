"""Chain-wide daily reports: adoption, congestion and token volume.

These do not depend on a campaign; they summarise whole chains per UTC day.
Per-day results are small (chains x days), so windows over days run on
already aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.operators.approx import distinct_estimate

GWEI = 1e9


def new_signers_daily(transactions: DataFrame) -> DataFrame:
    """Per chain and day: signers, first-time signers, returning and cumulative signers."""
    active = transactions.select("chain", "from_address",
                                 F.to_date("block_timestamp").alias("tx_date")).distinct()
    firsts = active.groupBy("chain", "from_address").agg(F.min("tx_date").alias("first_day"))
    new = firsts.groupBy("chain", F.col("first_day").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("new_signers"))
    signers = active.groupBy("chain", "tx_date").agg(F.count(F.lit(1)).alias("signers"))
    out = signers.join(new, ["chain", "tx_date"], "left")
    w = (Window.partitionBy("chain").orderBy("tx_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    new_col = F.coalesce("new_signers", F.lit(0).cast("bigint"))
    return out.select(
        "chain", "tx_date", "signers", new_col.alias("new_signers"),
        (F.col("signers") - new_col).alias("returning_signers"),
        F.sum(new_col).over(w).cast("bigint").alias("cumulative_signers"),
    )


def _median_of(values: F.Column) -> F.Column:
    """Median of a numeric array (mean of the two middle values for an even count)."""
    s = F.array_sort(values)
    n = F.size(s)
    lo = F.element_at(s, ((n + 1) / 2).cast("int"))
    hi = F.element_at(s, (n / 2 + 1).cast("int"))
    return F.when(n % 2 == 1, lo).otherwise((lo + hi) / 2)


def gas_price_spikes(transactions: DataFrame, factor: float = 3.0, lookback_days: int = 7,
                     min_days: int = 3) -> DataFrame:
    """Days whose mean paid gas price exceeds ``factor`` times the median of the prior week."""
    daily = transactions.groupBy("chain", F.to_date("block_timestamp").alias("tx_date")).agg(
        (F.try_divide(F.sum("effective_gas_price").cast("double"),
                      F.count("effective_gas_price")) / F.lit(GWEI)).alias("mean_gwei"))
    daily = daily.filter(F.col("mean_gwei").isNotNull())
    w = Window.partitionBy("chain").orderBy(F.unix_date("tx_date")) \
        .rangeBetween(-lookback_days, -1)
    prior = daily.withColumn("_prior", F.collect_list("mean_gwei").over(w))
    judged = prior.filter(F.size("_prior") >= min_days).withColumn(
        "baseline_gwei", _median_of(F.col("_prior")))
    return judged.filter(F.col("mean_gwei") > F.lit(factor) * F.col("baseline_gwei")).select(
        "chain", "tx_date", "mean_gwei", "baseline_gwei",
        (F.col("mean_gwei") / F.col("baseline_gwei")).alias("ratio"))


def chain_token_volume_daily(ledger: DataFrame) -> DataFrame:
    """Per chain, token and day of the multichain ledger: counts, distinct parties, volumes."""
    return ledger.groupBy(
        "chain", F.col("contract_address").alias("token"), F.col("block_date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("from_address").alias("senders"),
        F.count_distinct("to_address").alias("receivers"),
        F.sum("amount").alias("volume"),
        F.sum("amount_usd").alias("volume_usd"),
        (F.count("amount_usd") / F.count(F.lit(1))).alias("priced_share"),
    )


def approx_daily_signers(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per chain and day: estimated distinct signers and distinct token senders.

    Sketch-based estimates; small days are counted exactly (see
    :func:`dropsight.operators.approx.distinct_estimate`).
    """
    tx_rows = transactions.select("chain", F.to_date("block_timestamp").alias("day"),
                                  F.lower("from_address").alias("who"))
    tr_rows = transfers.select("chain", F.to_date("block_timestamp").alias("day"),
                               F.lower("from_address").alias("who"))
    signers = distinct_estimate(tx_rows, ["chain", "day"], "who", "signers")
    senders = distinct_estimate(tr_rows, ["chain", "day"], "who", "token_senders")
    out = signers.join(senders, ["chain", "day"], "full")
    return out.select("chain", "day",
                      F.coalesce("signers", F.lit(0).cast("bigint")).alias("signers"),
                      F.coalesce("token_senders", F.lit(0).cast("bigint")).alias("token_senders"))


def approx_gas_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per chain and day: approximate median and 90th percentile paid gas price (gwei)."""
    priced = transactions.filter(F.col("effective_gas_price").isNotNull())
    gwei = F.col("effective_gas_price").cast("double") / F.lit(GWEI)
    q = priced.groupBy("chain", F.to_date("block_timestamp").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.percentile_approx(gwei, [0.5, 0.9], accuracy).alias("_q"))
    return q.select("chain", "tx_date", "tx_count", F.col("_q")[0].alias("median_gwei"),
                    F.col("_q")[1].alias("p90_gwei"))
