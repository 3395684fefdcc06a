"""Reports on claim transactions: their fees, their signers and their batching.

A claim transaction of a campaign is a transaction on its chain holding a
transfer of its token from its distributor inside the claim period.  Claim
transfers are reduced to one row per (campaign, transaction) before any
join with the transaction table, so the joins are keyed by transaction and
never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import to_units
from dropsight.operators.cohort import campaign_token_rows


def claim_rows(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    rows = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim")
    return rows.filter((F.col("from_address") == F.col("distributor"))
                       & F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end")))


def claim_txs(transfers: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """One row per (campaign, chain, tx_hash): claim transfers, recipients, time."""
    return claim_rows(transfers, campaigns).groupBy("campaign_id", "chain", "tx_hash").agg(
        F.count(F.lit(1)).alias("claim_transfers"),
        F.count_distinct("to_address").alias("recipients"),
        F.min("block_timestamp").alias("block_timestamp"),
    )


def _fee(price_col: str = "effective_gas_price"):
    return F.col("gas_used").cast("decimal(20,0)") * F.col(price_col)


def claim_gas_costs(transfers: DataFrame, transactions: DataFrame,
                    campaigns: CampaignSet) -> DataFrame:
    """Per campaign and claim day: fees of claim transactions against all other transactions."""
    txs = claim_txs(transfers, campaigns).withColumn("tx_date", F.to_date("block_timestamp"))
    chain_txs = campaigns.prune(transactions, "block_timestamp", "claim", pad_days=1)
    joined = txs.join(chain_txs.select("chain", "tx_hash", F.col("block_timestamp").alias("_tx_ts"),
                                       "gas_used", "effective_gas_price"),
                      ["chain", "tx_hash"], "left")
    present = F.col("_tx_ts").isNotNull()
    claim_side = joined.groupBy("campaign_id", "chain", "tx_date").agg(
        F.count_if(present).alias("claim_txs"),
        F.count_if(~present).alias("missing_txs"),
        F.sum(F.when(present, _fee())).alias("_claim_fee"),
    )
    present_by_tx_day = joined.filter(present).groupBy(
        "campaign_id", F.to_date("_tx_ts").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("_n_present"), F.sum(_fee()).alias("_fee_present"))
    day_totals = chain_txs.groupBy("chain", F.to_date("block_timestamp").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("_n_all"), F.sum(_fee()).alias("_fee_all"))
    out = claim_side.join(day_totals, ["chain", "tx_date"], "left") \
        .join(present_by_tx_day, ["campaign_id", "tx_date"], "left")
    zero = F.lit(0).cast("decimal(38,0)")
    other_fee = F.coalesce("_fee_all", zero) - F.coalesce("_fee_present", zero)
    return out.select(
        "campaign_id", "tx_date", "claim_txs", "missing_txs",
        to_units(F.coalesce("_claim_fee", zero), 18).alias("claim_fee_eth"),
        (F.coalesce("_n_all", F.lit(0)) - F.coalesce("_n_present", F.lit(0))).cast("bigint")
        .alias("other_txs"),
        to_units(other_fee, 18).alias("other_fee_eth"),
    )


def _claims_with_signer(transfers: DataFrame, transactions: DataFrame,
                        campaigns: CampaignSet) -> DataFrame:
    """Claim transactions with their signer and whether it is one of their recipients."""
    claims = claim_rows(transfers, campaigns)
    signers = transactions.filter(campaigns.chain_filter("chain")).select(
        "chain", "tx_hash", F.col("from_address").alias("signer"), F.lit(True).alias("_known"))
    tx_keys = claims.select("chain", "tx_hash").distinct()
    signers = signers.join(tx_keys, ["chain", "tx_hash"], "left_semi")
    tagged = claims.join(signers, ["chain", "tx_hash"], "left")
    return tagged.groupBy("campaign_id", "chain", "tx_hash").agg(
        F.count(F.lit(1)).alias("claims"),
        F.first("signer", ignorenulls=True).alias("signer"),
        F.max(F.coalesce("_known", F.lit(False))).alias("known"),
        F.max(F.coalesce(F.col("to_address") == F.col("signer"), F.lit(False))).alias("self_signed"),
        F.count_distinct("to_address").alias("recipients"),
        F.min("block_timestamp").alias("block_timestamp"),
    )


def claim_signers(transfers: DataFrame, transactions: DataFrame,
                  campaigns: CampaignSet) -> DataFrame:
    """Per campaign: claim transactions signed by a recipient, by another address, or unknown."""
    txs = _claims_with_signer(transfers, transactions, campaigns)
    cls = (F.when(~F.col("known"), "unknown").when(F.col("self_signed"), "self")
           .otherwise("other"))
    txs = txs.withColumn("signed_by", cls)
    per_signer = txs.groupBy("campaign_id", "signed_by", "signer").agg(
        F.count(F.lit(1)).alias("_txs"))
    top = per_signer.groupBy("campaign_id", "signed_by").agg(
        F.max(F.when(F.col("signed_by") != "unknown", F.col("_txs"))).alias("top_signer_txs"))
    per_class = txs.groupBy("campaign_id", "signed_by").agg(
        F.count(F.lit(1)).alias("txs"),
        F.count_distinct(F.when(F.col("signed_by") != "unknown", F.col("signer"))).alias("signers"),
        F.sum("claims").cast("bigint").alias("claims"),
    )
    return per_class.join(top, ["campaign_id", "signed_by"]).select(
        "campaign_id", "signed_by", "txs", "signers", "claims",
        F.coalesce("top_signer_txs", F.lit(0).cast("bigint")).alias("top_signer_txs"))


def batched_claims(transfers: DataFrame, transactions: DataFrame,
                   campaigns: CampaignSet) -> DataFrame:
    """Claim transactions with several claim sends or other transfers, with their signer."""
    txs = _claims_with_signer(transfers, transactions, campaigns)
    keys = txs.select("chain", "tx_hash").distinct()
    all_in_tx = transfers.filter(campaigns.chain_filter("chain")) \
        .join(keys, ["chain", "tx_hash"], "left_semi") \
        .groupBy("chain", "tx_hash").agg(F.count(F.lit(1)).alias("_all"))
    out = txs.join(all_in_tx, ["chain", "tx_hash"], "left")
    other = (F.coalesce("_all", F.lit(0)) - F.col("claims")).cast("bigint")
    out = out.select(
        "campaign_id", "tx_hash", "block_timestamp",
        F.col("claims").alias("claim_transfers"), "recipients",
        other.alias("other_transfers"), "signer",
        F.when(F.col("signer").isNotNull(), F.col("self_signed")).alias("signer_is_recipient"),
    )
    return out.filter((F.col("claim_transfers") > 1) | (F.col("other_transfers") > 0))


def campaign_claim_funnel(transfers: DataFrame, transactions: DataFrame,
                          campaigns: CampaignSet) -> DataFrame:
    """Per campaign and claim day: how uptake was driven.

    Splits each day's claim transfers into first claims (the recipient's
    earliest claim of the campaign, ordered by time, transaction and event
    index), repeat claims and claims to a NULL receiver; and, by the signer
    class of their transaction (as in ``claim_signers``), into relayed claims
    (known signer that is not a recipient) and claims whose transaction is
    missing.  ``recipients_to_date`` is the running count of first claims.

    Each recipient's first claim is found by a ``min`` aggregate (combined
    map-side, so a wallet with very many claims costs one row per task) and
    joined back on the unique transfer key; the signer join is keyed by
    transaction after claims are reduced per transaction and day.
    """
    claims = claim_rows(transfers, campaigns)
    firsts = claims.filter(F.col("to_address").isNotNull()) \
        .groupBy("campaign_id", "to_address") \
        .agg(F.min(F.struct("block_timestamp", "tx_hash", "event_index")).alias("_f")) \
        .select("campaign_id", F.col("_f.tx_hash").alias("tx_hash"),
                F.col("_f.event_index").alias("event_index"), F.lit(True).alias("_first"))
    tagged = claims.join(firsts, ["campaign_id", "tx_hash", "event_index"], "left")
    per_tx = tagged.groupBy("campaign_id", "chain", "tx_hash",
                            F.to_date("block_timestamp").alias("claim_date")).agg(
        F.count(F.lit(1)).alias("_claims"),
        F.count_if(F.coalesce("_first", F.lit(False))).alias("_first_claims"),
        F.count_if(F.col("to_address").isNull()).alias("_null_claims"),
    )
    signed = _claims_with_signer(transfers, transactions, campaigns).select(
        "campaign_id", "chain", "tx_hash", "known", "self_signed")
    joined = per_tx.join(signed, ["campaign_id", "chain", "tx_hash"], "left")
    relayed = F.col("known") & ~F.col("self_signed")
    zero = F.lit(0).cast("bigint")
    daily = joined.groupBy("campaign_id", "claim_date").agg(
        F.count(F.lit(1)).alias("claim_txs"),
        F.sum("_claims").cast("bigint").alias("claims"),
        F.sum("_first_claims").cast("bigint").alias("first_claims"),
        F.sum(F.col("_claims") - F.col("_first_claims") - F.col("_null_claims"))
        .cast("bigint").alias("repeat_claims"),
        F.sum("_null_claims").cast("bigint").alias("null_receiver_claims"),
        F.sum(F.when(relayed, F.col("_claims")).otherwise(zero)).cast("bigint")
        .alias("relayed_claims"),
        F.sum(F.when(~F.col("known"), F.col("_claims")).otherwise(zero)).cast("bigint")
        .alias("unknown_signer_claims"),
    )
    to_date = Window.partitionBy("campaign_id").orderBy("claim_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "campaign_id", "claim_date", "claim_txs", "claims", "first_claims", "repeat_claims",
        "null_receiver_claims", "relayed_claims", "unknown_signer_claims",
        F.sum("first_claims").over(to_date).cast("bigint").alias("recipients_to_date"))
