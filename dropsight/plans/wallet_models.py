"""Wallet-level models: early prediction of full sellers and sybil scoring.

Features are built with DataFrame joins and aggregations; the seller model
is a Spark ML pipeline (vector assembly, scaling, logistic regression), so
training runs distributed over the executors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsight.campaigns import CampaignSet
from dropsight.functions.numbers import at_least_share
from dropsight.operators.cohort import campaign_token_rows, direct_positions
from dropsight.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FEATURES = ("log_received", "claims", "sent_share_7d", "sends_7d", "destinations_7d",
            "hours_to_first_send_7d", "txs_7d", "fee_eth_7d")
HORIZON_DAYS = 7


@dataclass
class SellerModelResult:
    """Test-wallet scores, the area under the ROC curve and the fitted model."""

    scores: DataFrame
    auc: float
    model: PipelineModel


def seller_features(transfers: DataFrame, transactions: DataFrame,
                    campaigns: CampaignSet) -> DataFrame:
    """Per recipient: the full-seller label and features from its first week after claiming.

    Only rows stamped before first_claim + 7 days feed the features (claims
    included); the label uses the whole observation period.
    """
    positions = direct_positions(transfers, campaigns, keep_null_receiver=False)
    dim = campaigns.dimension.select("campaign_id", "sold_at", "decimals", "chain")
    members = positions.join(dim, "campaign_id").select(
        "campaign_id", "chain", "wallet", "first_claim", "decimals",
        at_least_share("sent", "received", "sold_at").alias("label"),
        (F.col("first_claim") + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")).alias("horizon"))
    claims = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim").filter(
        (F.col("from_address") == F.col("distributor"))
        & F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end"))) \
        .select("campaign_id", F.col("to_address").alias("wallet"), "block_timestamp", "raw_amount")
    early_claims = claims.join(members.select("campaign_id", "wallet", "horizon"),
                               ["campaign_id", "wallet"]) \
        .filter(F.col("block_timestamp") < F.col("horizon")) \
        .groupBy("campaign_id", "wallet").agg(F.sum("raw_amount").alias("received_7d"),
                                              F.count(F.lit(1)).alias("claims_7d"))
    members = members.join(early_claims, ["campaign_id", "wallet"]).select(
        "*", (F.col("received_7d").cast("double") / F.pow(F.lit(10.0), F.col("decimals")))
        .alias("_tokens"))
    sends = campaign_token_rows(transfers, campaigns, "block_timestamp", "observe") \
        .filter(F.col("block_timestamp") >= F.col("observe_start")) \
        .select("campaign_id", F.col("from_address").alias("wallet"), "block_timestamp",
                "to_address", "raw_amount")
    early = sends.join(members.select("campaign_id", "wallet", "first_claim", "horizon"),
                       ["campaign_id", "wallet"]).filter(F.col("block_timestamp") < F.col("horizon"))
    send_feats = early.groupBy("campaign_id", "wallet").agg(
        F.sum("raw_amount").alias("_sent_7d"),
        F.count(F.lit(1)).alias("sends_7d"),
        F.count_distinct("to_address").alias("destinations_7d"),
        F.min(F.when(F.col("block_timestamp") >= F.col("first_claim"), F.col("block_timestamp")))
        .alias("_first_send"))
    txs = transactions.filter(campaigns.chain_filter("chain")).select(
        "chain", F.col("from_address").alias("wallet"), "block_timestamp", "gas_used",
        "effective_gas_price")
    tx_feats = txs.join(members.select("campaign_id", "chain", "wallet", "horizon"),
                        ["chain", "wallet"]).filter(F.col("block_timestamp") < F.col("horizon")) \
        .groupBy("campaign_id", "wallet").agg(
            F.count(F.lit(1)).alias("txs_7d"),
            (F.coalesce(F.sum(F.col("gas_used").cast("decimal(20,0)") * F.col("effective_gas_price")),
                        F.lit(0)).cast("double") / F.lit(1e18)).alias("fee_eth_7d"))
    out = members.join(send_feats, ["campaign_id", "wallet"], "left") \
        .join(tx_feats, ["campaign_id", "wallet"], "left")
    hours = (F.unix_micros("_first_send") - F.unix_micros("first_claim")) / F.lit(3.6e9)
    share = F.try_divide(F.coalesce("_sent_7d", F.lit(0)).cast("double"),
                         F.col("received_7d").cast("double"))
    return out.select(
        "campaign_id", "wallet", "label", "first_claim", "horizon",
        F.log1p("_tokens").alias("log_received"),
        F.col("claims_7d").cast("double").alias("claims"),
        F.log1p(F.coalesce(share, F.lit(0.0))).alias("sent_share_7d"),
        F.coalesce("sends_7d", F.lit(0)).cast("double").alias("sends_7d"),
        F.coalesce("destinations_7d", F.lit(0)).cast("double").alias("destinations_7d"),
        F.coalesce(hours, F.lit(24.0 * HORIZON_DAYS)).alias("hours_to_first_send_7d"),
        F.coalesce("txs_7d", F.lit(0)).cast("double").alias("txs_7d"),
        F.coalesce("fee_eth_7d", F.lit(0.0)).alias("fee_eth_7d"),
    )


def is_test_wallet(wallet: F.Column, share: int = 5) -> F.Column:
    """About one wallet in ``share`` goes to the test split, fixed by the wallet text."""
    return F.pmod(F.xxhash64(F.lower(wallet)), F.lit(share)) == 0


def _scored(features: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(features).withColumn("score", vector_to_array("probability")[1])


def score_sellers(transfers: DataFrame, transactions: DataFrame, campaigns: CampaignSet,
                  model_path: str) -> DataFrame:
    """Score every recipient with a model that :func:`seller_prediction` saved.

    Only rows before a wallet's first claim plus seven days enter its score.
    """
    features = seller_features(transfers, transactions, campaigns)
    return _scored(features, PipelineModel.load(model_path)).select("campaign_id", "wallet", "score")


def seller_prediction(transfers: DataFrame, transactions: DataFrame, campaigns: CampaignSet,
                      model_path: str | None = None) -> SellerModelResult:
    """Fit a logistic model on training wallets and score the test wallets.

    The features are checkpointed once to the shared checkpoint folder: the
    scaler, the solver, the test scoring and the evaluation each read them,
    and each would otherwise repeat the joins over the full transfer and
    transaction tables.
    """
    feats = seller_features(transfers, transactions, campaigns) \
        .withColumn("_y", F.col("label").cast("double")) \
        .withColumn("_test", is_test_wallet(F.col("wallet")))
    ensure_checkpoint_dir(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_y", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(feats.filter(~F.col("_test")))
    scored = _scored(feats.filter(F.col("_test")), model)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="_y",
                                        metricName="areaUnderROC").evaluate(scored)
    log.info("seller prediction: ROC AUC on test wallets = %.4f", auc)
    if model_path:
        model.write().save(model_path)
    return SellerModelResult(
        scores=scored.select("campaign_id", "wallet", "label", "score"), auc=auc, model=model)


# A shared controller is looked for among wallets with one of these in common,
LINKS = ("funder", "signer", "first_exit")
# as far as they also agree in one of these more often than all recipients do.
PATTERNS = ("claim_slot", "received", "exit_elsewhere")
# So many imagined partners at the campaign's usual rate keep tiny groups from standing out.
PRIOR_PARTNERS = 3


def _wallet_traits(transfers: DataFrame, transactions: DataFrame,
                   campaigns: CampaignSet) -> DataFrame:
    """Per recipient: who first funded it, who signed its first claim, when, how much, first exit."""
    claims = campaign_token_rows(transfers, campaigns, "block_timestamp", "claim").where(
        (F.col("from_address") == F.col("distributor")) & F.col("to_address").isNotNull()
        & F.col("block_timestamp").between(F.col("claim_start"), F.col("claim_end")))
    members = claims.groupBy("campaign_id", "chain", F.col("to_address").alias("wallet")).agg(
        F.sum("raw_amount").alias("received"),
        F.min(F.struct("block_timestamp", "tx_hash")).alias("_claim")).select(
            "campaign_id", "chain", "wallet", "received", "_claim.*")
    # Money from any distributor is a claim, not funding.
    distributors = campaigns.dimension.select("chain", F.col("distributor").alias("from_address"))
    funding = transfers.where(campaigns.chain_filter("chain")) \
        .join(distributors, ["chain", "from_address"], "left_anti") \
        .groupBy("chain", F.col("to_address").alias("wallet")) \
        .agg(F.min(F.struct("block_timestamp", "from_address")).alias("_funding"))
    signers = campaigns.prune(transactions, "block_timestamp", "claim").select(
        "chain", "tx_hash", F.col("from_address").alias("signer"))
    exits = campaign_token_rows(transfers, campaigns, "block_timestamp", "observe").where(
        F.col("block_timestamp").between(F.col("observe_start"), F.col("observe_end"))
        & F.col("to_address").isNotNull()) \
        .groupBy("campaign_id", F.col("from_address").alias("wallet")) \
        .agg(F.min(F.struct("block_timestamp", "to_address")).alias("_exit"))
    return members.join(funding, ["chain", "wallet"], "left") \
        .join(signers, ["chain", "tx_hash"], "left") \
        .join(exits, ["campaign_id", "wallet"], "left").select(
            "campaign_id", "wallet", "received",
            F.when(F.col("_funding.block_timestamp") < F.col("block_timestamp"),
                   F.col("_funding.from_address")).alias("funder"),
            F.when(F.col("signer") != F.col("wallet"), F.col("signer")).alias("signer"),
            F.col("_exit.to_address").alias("first_exit"),
            # Customers of one exchange often pay back in where they were paid out.
            F.when(~F.col("_exit.to_address").eqNullSafe(F.col("_funding.from_address")),
                   F.col("_exit.to_address")).alias("exit_elsewhere"),
            F.floor(F.unix_seconds("block_timestamp") / 600).alias("claim_slot"))


def sybil_wallet_scoring(transfers: DataFrame, transactions: DataFrame,
                         campaigns: CampaignSet) -> DataFrame:
    """Score recipients for being one of many wallets of a single farmer.

    Sharing a funder, a claim signer or a first destination proves little by
    itself: exchanges and relayers serve thousands of strangers.  So the score
    asks how many of those partners also claimed in the same ten minutes, got
    the same amount or sent it to the same address, and counts only what goes
    beyond the rate among all recipients of the campaign.  Rates do not depend
    on the size of the data.  The excesses e of all pairs of a link and a
    pattern combine to 1 - prod(1 - e), from 0 to 1.
    """
    traits = _wallet_traits(transfers, transactions, campaigns)
    ensure_checkpoint_dir(traits.sparkSession)
    traits = traits.checkpoint(eager=True)

    def with_group(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        """Add how many recipients share these traits; NULL where one is missing."""
        sizes = traits.groupBy("campaign_id", *keys).agg(F.count("*").alias(name))
        return rows.join(sizes, ["campaign_id", *keys], "left")

    rows = with_group(traits, "_all")
    for pattern in PATTERNS:
        rows = with_group(rows, f"_{pattern}", pattern)
    for link in LINKS:
        rows = with_group(rows, f"{link}_group", link)
    innocent = F.lit(1.0)
    for link in LINKS:
        for pattern in PATTERNS:
            if (link, pattern) == ("first_exit", "exit_elsewhere"):
                continue
            rows = with_group(rows, f"_{link}_{pattern}", link, pattern)
            usual = F.try_divide(F.col(f"_{pattern}") - 1, F.col("_all") - 1)
            partners = F.col(f"{link}_group") - 1
            seen = (F.col(f"_{link}_{pattern}") - 1 + PRIOR_PARTNERS * usual) \
                / (partners + PRIOR_PARTNERS)
            excess = F.greatest(seen - usual, F.lit(0.0))
            innocent = innocent * (1 - F.coalesce(excess, F.lit(0.0)))
    return rows.select(
        "campaign_id", "wallet", *LINKS,
        *[F.coalesce(f"{link}_group", F.lit(1)).cast("bigint").alias(f"{link}_group")
          for link in LINKS],
        (1 - innocent).alias("score"))
