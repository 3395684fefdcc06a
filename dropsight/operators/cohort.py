"""Claim cohorts and per-wallet positions.

A *claim* is a transfer of a campaign's token from its distributor inside
the claim period; its receivers are the *cohort*.  For each cohort wallet
the analyses need what it received in claims and what it sent on during
the observation period.

:func:`direct_positions` computes both in one pass: every transfer of a
campaign token emits up to two entries (a claim entry for its receiver, a
send entry for its sender), and a single ``groupBy(campaign_id, wallet)``
sums them.  Spark aggregates partially before the shuffle, so a hot key such
as the distributor (which sends every claim) collapses to one row per task
before anything moves, and the cohort is never joined back to the large
table.

:func:`same_tx_positions` builds the cohort the leg ledger way: every
receive leg in a transaction that holds a distributor send leg.  The sends
are counted per transaction first, so the join multiplies by that count
instead of fanning rows out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import at_least_share, at_most_share, pct, to_units

POSITION_COLUMNS = ("campaign_id", "wallet", "received", "claim_count", "sent", "send_count",
                    "first_claim", "last_claim")


def campaign_token_rows(transfers: DataFrame, campaigns: CampaignSet, time_col: str,
                        *kinds: str, token_col: str = "contract_address",
                        pad_days: int = 0) -> DataFrame:
    """Transfers of each campaign's token on its chain, tagged with the campaign.

    Literal chain and time-envelope filters reach the scan first; the
    broadcast join on (chain, token) then attaches the campaign row.
    """
    pruned = campaigns.prune(transfers, time_col, *kinds, pad_days=pad_days)
    dim = campaigns.dimension.withColumnRenamed("chain", "_c_chain")
    return pruned.join(
        dim, (pruned["chain"] == dim["_c_chain"]) & (pruned[token_col] == dim["token"]), "inner"
    ).drop("_c_chain")


def direct_positions(
    transfers: DataFrame,
    campaigns: CampaignSet,
    *,
    time_col: str = "block_timestamp",
    amount: Column | None = None,
    amount_type: DecimalType = DecimalType(38, 0),
    exclude_distributor: bool = False,
    keep_null_receiver: bool = True,
) -> DataFrame:
    """Per campaign and claim receiver: received and sent on, in one shuffle.

    ``amount`` is an exact decimal column of ``amount_type`` (base units by
    default); NULL amounts add nothing.  Claims
    are distributor transfers in [claim_start, claim_end]; sends are the
    receiver's transfers of the token in [observe_start, observe_end], to
    anyone and at any time relative to its claim.  Zero-amount claims make a
    wallet a member.  A NULL receiver forms one group (it sends nothing)
    unless ``keep_null_receiver`` is false.

    Columns: campaign_id, wallet, received, claim_count, sent, send_count,
    first_claim, last_claim.
    """
    amt = amount if amount is not None else F.col("raw_amount")
    rows = campaign_token_rows(transfers, campaigns, time_col, "claim", "observe")
    ts = F.col(time_col)
    is_claim = (F.col("from_address") == F.col("distributor")) & ts.between(
        F.col("claim_start"), F.col("claim_end"))
    if exclude_distributor:
        is_claim = is_claim & ~F.col("to_address").eqNullSafe(F.col("distributor"))
    if not keep_null_receiver:
        is_claim = is_claim & F.col("to_address").isNotNull()
    is_send = ts.between(F.col("observe_start"), F.col("observe_end"))
    entries = _position_entries(is_claim, is_send, amt.cast(amount_type), amount_type, ts)
    return (
        rows.select("campaign_id", F.inline(entries))
        .groupBy("campaign_id", "wallet")
        .agg(
            F.sum("claimed").alias("received"),
            F.sum("claims").alias("claim_count"),
            F.sum("sent").alias("sent"),
            F.sum("sends").alias("send_count"),
            F.min("claim_time").alias("first_claim"),
            F.max("claim_time").alias("last_claim"),
        )
        .filter(F.col("claim_count") > 0)
    )


def _position_entries(is_claim: Column, is_send: Column, amt: Column,
                      amount_type: DecimalType, ts: Column) -> Column:
    """Up to two entries per transfer: a claim for the receiver, a send for the sender."""
    zero = F.lit(0).cast(amount_type)
    value = F.coalesce(amt, zero)
    claim = F.struct(
        F.col("to_address").alias("wallet"), value.alias("claimed"), F.lit(1).alias("claims"),
        zero.alias("sent"), F.lit(0).alias("sends"), ts.alias("claim_time"))
    send = F.struct(
        F.col("from_address").alias("wallet"), zero.alias("claimed"), F.lit(0).alias("claims"),
        value.alias("sent"), F.lit(1).alias("sends"), F.lit(None).cast("timestamp").alias("claim_time"))
    return F.array_compact(F.array(F.when(is_claim, claim), F.when(is_send, send)))


def same_tx_recipients(legs: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign, wallets receiving any leg in a transaction with a claim send.

    A distributor send leg of the campaign token in the claim period marks
    its transaction; each receive leg of that transaction (any token, any
    time) pairs with each such send.  Sends are counted per transaction
    first, so a transaction with m sends weighs its receive legs by m.

    Columns: campaign_id, wallet, received (absolute base units summed over
    pairs), pair_count.
    """
    sends = campaign_token_rows(legs.filter(F.col("direction") == "send"), campaigns,
                                "block_time", "claim", token_col="token")
    claim_txs = (
        sends.filter((F.col("wallet") == F.col("distributor"))
                     & F.col("block_time").between(F.col("claim_start"), F.col("claim_end")))
        .groupBy("campaign_id", "chain", "tx_hash")
        .agg(F.count(F.lit(1)).alias("sends"))
    )
    receives = legs.filter((F.col("direction") == "receive") & campaigns.chain_filter("chain")) \
        .select("chain", "tx_hash", "wallet", F.abs("raw_amount").alias("size"))
    return (
        claim_txs.join(receives, ["chain", "tx_hash"], "inner")
        .groupBy("campaign_id", "wallet")
        .agg(F.sum(F.col("size") * F.col("sends")).cast(DecimalType(38, 0)).alias("received"),
             F.sum("sends").alias("pair_count"))
    )


def leg_outflow(legs: DataFrame, campaigns: CampaignSet, exclude_distributor: bool = True) -> DataFrame:
    """Per campaign and wallet: absolute base units of the token sent in observation."""
    sends = campaign_token_rows(legs.filter(F.col("direction") == "send"), campaigns,
                                "block_time", "observe", token_col="token")
    cond = F.col("block_time").between(F.col("observe_start"), F.col("observe_end"))
    if exclude_distributor:
        cond = cond & (F.col("wallet") != F.col("distributor"))
    return (
        sends.filter(cond)
        .groupBy("campaign_id", "wallet")
        .agg(F.sum(F.abs("raw_amount")).alias("sent"), F.count(F.lit(1)).alias("send_count"))
    )


def same_tx_positions(legs: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Positions of the same-transaction cohort; the distributor's own sends count 0."""
    recipients = same_tx_recipients(legs, campaigns)
    outflow = leg_outflow(legs, campaigns, exclude_distributor=True)
    return recipients.join(outflow, ["campaign_id", "wallet"], "left").select(
        "campaign_id", "wallet", "received",
        F.coalesce("sent", F.lit(0).cast(DecimalType(38, 0))).alias("sent"))


def classify_positions(positions: DataFrame, campaigns: CampaignSet, scale: int = 0) -> DataFrame:
    """Add sent_capped = least(sent, received), is_sold and is_kept.

    Sold: sent >= sold_at * received; kept: sent <= kept_at * received, both
    exact; zero receipts make a wallet both, a partial sale neither.
    """
    dim = campaigns.dimension.select("campaign_id", "sold_at", "kept_at", "decimals")
    return positions.join(dim, "campaign_id", "inner").select(
        "*",
        F.least("sent", "received").alias("sent_capped"),
        at_least_share("sent", "received", "sold_at", scale).alias("is_sold"),
        at_most_share("sent", "received", "kept_at", scale).alias("is_kept"),
    )


def wallet_behavior(classified: DataFrame, campaigns: CampaignSet) -> DataFrame:
    """Per campaign: sold, kept and total wallets and their percentages.

    Counts cover non-NULL wallets; every campaign gets a row, zero-filled.
    The NULL receiver is left out of the counts and not filtered, as a filter
    would move below the positions: in one plan with :func:`token_totals`,
    Spark then computes the positions once for both.
    """
    known = F.col("wallet").isNotNull()
    counts = classified.groupBy("campaign_id").agg(
        F.count_if(known & F.col("is_sold")).alias("sold_wallets"),
        F.count_if(known & F.col("is_kept")).alias("kept_wallets"),
        F.count("wallet").alias("total_wallets"),
    )
    base = campaigns.dimension.select("campaign_id")
    out = base.join(counts, "campaign_id", "left").select(
        "campaign_id",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
          for c in ("sold_wallets", "kept_wallets", "total_wallets")],
    )
    return out.select(
        "*",
        pct("sold_wallets", "total_wallets").alias("pct_sold"),
        pct("kept_wallets", "total_wallets").alias("pct_kept"),
    )


def token_totals(classified: DataFrame, campaigns: CampaignSet, scale: int = 0) -> DataFrame:
    """Per campaign: exact sums of received, capped sent and kept, and wallet count.

    Every campaign gets a row; sums are NULL without recipients.  Amounts are
    converted to tokens (``/10^decimals`` for base units) at the end.
    """
    sums = classified.groupBy("campaign_id").agg(
        F.sum("received").alias("_received"),
        F.sum("sent_capped").alias("_capped"),
        F.count("wallet").alias("_wallets"),
    )
    dim = campaigns.dimension.select("campaign_id", "decimals")
    joined = dim.join(sums, "campaign_id", "left")
    divisor: Column | int = F.col("decimals") if scale == 0 else 0
    return joined.select(
        "campaign_id",
        to_units("_received", divisor).alias("total_received"),
        to_units("_capped", divisor).alias("total_sent"),
        to_units(F.col("_received") - F.col("_capped"), divisor).alias("total_kept"),
        pct("_capped", "_received").alias("pct_sold"),
        pct(F.col("_received") - F.col("_capped"), "_received").alias("pct_kept"),
        F.coalesce("_wallets", F.lit(0).cast("bigint")).alias("num_recipients"),
    )
