"""Provider reconciliation: the curated and ledger providers side by side.

Each report builds the same measure from both providers and aligns the two
with :func:`dropsight.operators.reconcile.reconcile` or a keyed full join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import SCALED_UNITS, to_units
from dropsight.operators.activity import attach_campaign_days
from dropsight.operators.cohort import campaign_token_rows, direct_positions
from dropsight.operators.reconcile import reconcile, within
from dropsight.plans import curated, ledger


def reconcile_transfer_sources(transfers: DataFrame, ledger_transfers: DataFrame,
                               rel_tol: float = 1e-9) -> DataFrame:
    """Transfer-by-transfer comparison of scaled amounts on the chains both cover."""
    left = transfers.select("chain", "tx_hash", F.col("event_index").cast("bigint"),
                            F.col("amount").alias("left_amount"), F.lit(True).alias("_l"))
    chains = transfers.select("chain").distinct()
    right = ledger_transfers.join(chains, "chain", "left_semi").select(
        "chain", "tx_hash", F.col("event_index").cast("bigint"),
        F.col("amount").alias("right_amount"), F.lit(True).alias("_r"))
    joined = left.join(right, ["chain", "tx_hash", "event_index"], "full")
    status = (F.when(F.col("_l").isNull(), "right_only").when(F.col("_r").isNull(), "left_only")
              .when(within(F.col("left_amount"), F.col("right_amount"), rel_tol), "match")
              .otherwise("mismatch"))
    return joined.select("chain", "tx_hash", "event_index", "left_amount", "right_amount",
                         status.alias("status"))


def _daily_claims(rows: DataFrame, campaigns: CampaignSet, time_col: str, name: str) -> DataFrame:
    tagged = campaign_token_rows(rows, campaigns, time_col, "activity")
    day = F.to_date(time_col)
    claims = tagged.filter((F.col("from_address") == F.col("distributor"))
                           & day.between(F.col("activity_start"), F.col("activity_end")))
    return claims.groupBy("campaign_id", day.alias("date")).agg(F.count(F.lit(1)).alias(name))


def reconcile_activity_counts(transfers: DataFrame, ledger_transfers: DataFrame,
                              campaigns: CampaignSet) -> DataFrame:
    """Per campaign and day: claim counts from both providers and their difference."""
    left = _daily_claims(transfers, campaigns, "block_timestamp", "curated_claims")
    right = _daily_claims(ledger_transfers, campaigns, "block_time", "ledger_claims")
    joined = left.join(right, ["campaign_id", "date"], "full")
    c = F.coalesce("curated_claims", F.lit(0).cast("bigint"))
    d = F.coalesce("ledger_claims", F.lit(0).cast("bigint"))
    return joined.select(
        "campaign_id", "date", c.alias("curated_claims"), d.alias("ledger_claims"),
        (c - d).alias("diff"), F.when(c == d, "match").otherwise("mismatch").alias("status"))


def reconcile_wallet_positions(transfers: DataFrame, ledger_transfers: DataFrame,
                               campaigns: CampaignSet, rel_tol: float = 1e-9) -> DataFrame:
    """Per campaign, wallet and metric: received and sent according to each provider."""
    dec = campaigns.dimension.select("campaign_id", "decimals")
    left = direct_positions(transfers, campaigns, keep_null_receiver=False) \
        .join(dec, "campaign_id").select(
            "campaign_id", "wallet", to_units("received", F.col("decimals")).alias("received"),
            to_units("sent", F.col("decimals")).alias("sent"))
    right = direct_positions(ledger_transfers, campaigns, time_col="block_time",
                             amount=F.col("amount"), amount_type=SCALED_UNITS,
                             keep_null_receiver=False).select(
        "campaign_id", "wallet", F.col("received").cast("double"), F.col("sent").cast("double"))
    return reconcile(left, right, ["campaign_id", "wallet"], ["received", "sent"], rel_tol)


def reconcile_price_series(transfers: DataFrame, ledger_transfers: DataFrame, quotes: DataFrame,
                           campaigns: CampaignSet) -> DataFrame:
    """Per campaign and day: the curated implied mean price against the feed-joined mean."""
    left = curated.curated_daily_price(transfers, campaigns).select(
        "campaign_id", "price_date", F.col("avg_price").alias("left_price"), F.lit(True).alias("_l"))
    right = ledger.ledger_daily_price_transfers(ledger_transfers, quotes, campaigns).select(
        "campaign_id", "price_date", F.col("avg_price").alias("right_price"),
        F.lit(True).alias("_r"))
    joined = left.join(right, ["campaign_id", "price_date"], "full")
    lp, rp = F.col("left_price"), F.col("right_price")
    status = (F.when(F.col("_r").isNull(), "left_only").when(F.col("_l").isNull(), "right_only")
              .when(lp.isNull() | rp.isNull(), "missing_price").otherwise("compared"))
    return joined.select("campaign_id", "price_date", "left_price", "right_price",
                         F.try_divide(lp - rp, F.when(rp != 0, rp)).alias("rel_diff"),
                         status.alias("status"))


def reconcile_gas_series(transactions: DataFrame, campaigns: CampaignSet,
                         rel_tol: float = 1e-9) -> DataFrame:
    """Per campaign, day and metric: fees and mean price at the bid against the paid price.

    Both sides come from one aggregation over the same transactions.
    """
    pruned = campaigns.prune(transactions, "block_timestamp", "gas")
    per_day = pruned.groupBy("chain", F.to_date("block_timestamp").alias("tx_date")).agg(
        *[agg for col in ("gas_price", "effective_gas_price") for agg in (
            F.sum(F.col("gas_used").cast("decimal(20,0)") * F.col(col)).alias(f"_fee_{col}"),
            F.sum(col).alias(f"_sum_{col}"), F.count(col).alias(f"_n_{col}"))])
    rows = attach_campaign_days(per_day, campaigns, "tx_date", "gas_start", "gas_end")

    def side(col: str, prefix: str) -> DataFrame:
        return rows.select(
            "campaign_id", "tx_date",
            to_units(f"_fee_{col}", 18).alias("total_gas_cost_eth"),
            (F.try_divide(F.col(f"_sum_{col}").cast("double"), F.col(f"_n_{col}")) / F.lit(1e9))
            .alias("avg_gas_price_gwei"))

    out = reconcile(side("gas_price", "l"), side("effective_gas_price", "r"),
                    ["campaign_id", "tx_date"], ["total_gas_cost_eth", "avg_gas_price_gwei"],
                    rel_tol, presence=False)
    return out
