"""The two airdrop campaigns the original dashboards measured, as a campaign table.

ARB on Arbitrum (claims from 2023-03-23) and OP on Optimism (claims from
2022-05-31).  Running the campaign reports over provider data with this
table reproduces those dashboards.  The two layouts used different activity
windows for OP, so the table is built for one layout at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropsight.sources.schemas import CAMPAIGNS

# Campaign parameters: chain, token and distributor addresses, decimals, and
# inclusive periods (timestamps for claim/observe, dates for the rest).
ARB = dict(
    campaign_id="arb_2023", chain="arbitrum",
    token_address="0x912ce59144191c1204e64559fe8253a0e49e6548",
    distributor_address="0x67a24ce4321ab3af51c2d0a4801c3e111d88c9d9",
    decimals=18,
    claim_start="2023-03-23 00:00:00", claim_end="2023-04-11 23:59:59",
    observe_start="2023-03-23 00:00:00", observe_end="2023-04-23 23:59:59",
    activity_start="2023-03-15", activity_end="2023-04-11",
    price_start="2023-01-23", price_end="2023-04-23",
    feed_start="2023-03-23", feed_end="2023-06-01",
    gas_start="2023-03-01", gas_end="2023-04-23",
    sold_at=1.0, kept_at=0.5,
)
OP = dict(
    campaign_id="op_2022", chain="optimism",
    token_address="0x4200000000000000000000000000000000000042",
    distributor_address="0xfedfaf1a10335448b7fa0268f56d2b44dbd357de",
    decimals=18,
    claim_start="2022-05-31 00:00:00", claim_end="2022-06-01 23:59:59",
    observe_start="2022-05-31 00:00:00", observe_end="2022-06-30 23:59:59",
    activity_start="2022-05-15", activity_end="2022-06-11",
    price_start="2022-03-23", price_end="2022-07-23",
    feed_start="2022-05-31", feed_end="2022-08-01",
    gas_start="2022-05-01", gas_end="2022-06-23",
    sold_at=1.0, kept_at=0.5,
)
# The curated-layout dashboard ran OP's activity share to 2022-07-01.
OP_CURATED_ACTIVITY_END = "2022-07-01"


def reference_campaigns(spark: SparkSession, layout: str = "ledger") -> DataFrame:
    """The ARB and OP campaigns as a raw campaign table (``ledger`` or ``curated`` layout)."""
    if layout not in ("ledger", "curated"):
        raise ValueError(f"unknown layout {layout!r}")
    op = dict(OP)
    if layout == "curated":
        op["activity_end"] = OP_CURATED_ACTIVITY_END
    return spark.createDataFrame([ARB, op], CAMPAIGNS)
