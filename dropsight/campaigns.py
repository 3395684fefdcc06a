"""Campaign parameters: parsing, validation and the broadcast dimension.

A campaign names a chain, a token, a distributor address and its periods.
The raw table holds periods as text; :func:`parse_campaigns` types them and
lower-cases addresses.  :func:`load_campaign_set` validates every row (a bad
or reversed period fails the job, naming the campaign and column), checks
that the table is small enough to broadcast and computes the overall time
envelope of each period kind.  The envelope becomes literal range filters
on the large tables, so Parquet row groups and ``block_date`` partitions
outside every campaign are skipped; the exact per-campaign periods are then
applied after a broadcast join on (chain, token).
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsight.functions.timeparse import day_end, day_start, parse_day, parse_utc_timestamp

# Periods given as timestamp text and as date text.
TIMESTAMP_PERIODS = ("claim", "observe")
DATE_PERIODS = ("activity", "price", "feed", "gas")

# The campaign table is broadcast to every task; above this many rows the
# jobs refuse to run rather than ship an unbounded table.
MAX_CAMPAIGNS = 100_000

# Text form of envelope bounds (UTC, microseconds).
_TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CAMPAIGN_COLUMNS = (
    "campaign_id", "chain", "token", "distributor", "decimals",
    "claim_start", "claim_end", "observe_start", "observe_end",
    "activity_start", "activity_end", "price_start", "price_end",
    "feed_start", "feed_end", "gas_start", "gas_end", "sold_at", "kept_at",
)


class CampaignError(ValueError):
    """A campaign row that cannot be used."""


def parse_campaigns(raw: DataFrame) -> DataFrame:
    """Typed campaign rows: UTC timestamps, dates and lower-case addresses."""
    cols = [
        F.col("campaign_id"),
        F.col("chain"),
        F.lower("token_address").alias("token"),
        F.lower("distributor_address").alias("distributor"),
        F.col("decimals"),
    ]
    for kind in TIMESTAMP_PERIODS:
        for end in ("start", "end"):
            cols.append(parse_utc_timestamp(f"{kind}_{end}").alias(f"{kind}_{end}"))
    for kind in DATE_PERIODS:
        for end in ("start", "end"):
            cols.append(parse_day(f"{kind}_{end}").alias(f"{kind}_{end}"))
    cols += [F.col("sold_at"), F.col("kept_at")]
    return raw.select(*cols)


@dataclass(frozen=True)
class CampaignSet:
    """Validated campaigns plus literal envelopes of their periods.

    ``bounds`` maps a period kind to the earliest start and latest end over
    all campaigns, as UTC timestamp text (date periods cover their whole
    last day), ready to become literal filters.
    """

    frame: DataFrame
    count: int
    chains: tuple[str, ...]
    bounds: dict[str, tuple[str | None, str | None]]

    @property
    def dimension(self) -> DataFrame:
        """The campaign rows, marked for broadcast (size checked at load)."""
        return F.broadcast(self.frame)

    def envelope(self, *kinds: str) -> tuple[str | None, str | None]:
        """Earliest start and latest end over the given period kinds."""
        lows = [self.bounds[k][0] for k in kinds if self.bounds[k][0] is not None]
        highs = [self.bounds[k][1] for k in kinds if self.bounds[k][1] is not None]
        return (min(lows) if lows else None, max(highs) if highs else None)

    def time_filter(self, column: str, *kinds: str, pad_days: int = 0) -> Column:
        """Literal range on a timestamp column covering every campaign's periods."""
        lo, hi = self.envelope(*kinds)
        if lo is None or hi is None:
            return F.lit(False)
        low = F.lit(lo).cast("timestamp")
        high = F.lit(hi).cast("timestamp")
        if pad_days:
            low = low - F.expr(f"INTERVAL {pad_days} DAYS")
            high = high + F.expr(f"INTERVAL {pad_days} DAYS")
        return F.col(column).between(low, high)

    def prune(self, df: DataFrame, time_col: str, *kinds: str, pad_days: int = 0) -> DataFrame:
        """Keep rows on a campaign chain inside the periods' envelope.

        Literal filters: Parquet skips row groups outside the envelope, and
        on a table partitioned by ``block_date`` the implied date range
        prunes whole partitions.
        """
        cond = self.chain_filter("chain") & self.time_filter(time_col, *kinds, pad_days=pad_days)
        lo, hi = self.envelope(*kinds)
        if "block_date" in df.columns and lo is not None and hi is not None:
            first = F.date_sub(F.to_date(F.lit(lo[:10])), pad_days)
            last = F.date_add(F.to_date(F.lit(hi[:10])), pad_days)
            cond = cond & F.col("block_date").between(first, last)
        return df.filter(cond)

    def chain_filter(self, column: str = "chain") -> Column:
        """Literal ``chain IN (...)`` over the campaign chains."""
        return F.col(column).isin(list(self.chains))


def load_campaign_set(raw: DataFrame) -> CampaignSet:
    """Parse and validate the campaign table in one small Spark action.

    Raises :class:`CampaignError` naming the campaign and column when a
    period does not parse or starts after it ends, or when the table is too
    large to broadcast.
    """
    typed = parse_campaigns(raw)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.first(F.when(F.size("problems") > 0, F.struct("campaign_id", "problems")),
                ignorenulls=True).alias("bad"),
        F.count(F.when(F.size("problems") > 0, 1)).alias("n_bad"),
    ]
    checks = typed.select("*", F.array_compact(F.array(*_problem_exprs())).alias("problems"))
    for kind in TIMESTAMP_PERIODS:
        aggs.append(F.date_format(F.min(f"{kind}_start"), _TS_TEXT).alias(f"{kind}_lo"))
        aggs.append(F.date_format(F.max(f"{kind}_end"), _TS_TEXT).alias(f"{kind}_hi"))
    for kind in DATE_PERIODS:
        aggs.append(F.date_format(day_start(F.min(f"{kind}_start")), _TS_TEXT).alias(f"{kind}_lo"))
        aggs.append(F.date_format(day_end(F.max(f"{kind}_end")), _TS_TEXT).alias(f"{kind}_hi"))
    aggs.append(F.sort_array(F.collect_set("chain")).alias("chains"))
    # One summary row; the chain set has at most as many entries as there
    # are campaigns, and the row count is checked before anything else.
    row = checks.agg(*aggs).collect()[0]
    if row["n"] > MAX_CAMPAIGNS:
        raise CampaignError(f"campaign table has {row['n']} rows, more than {MAX_CAMPAIGNS}")
    if row["n_bad"]:
        bad = row["bad"]
        raise CampaignError(
            f"campaign {bad['campaign_id']!r} is invalid: {'; '.join(bad['problems'])}"
            + (f" (and {row['n_bad'] - 1} more campaigns)" if row["n_bad"] > 1 else "")
        )
    bounds = {k: (row[f"{k}_lo"], row[f"{k}_hi"]) for k in TIMESTAMP_PERIODS + DATE_PERIODS}
    return CampaignSet(frame=typed, count=row["n"], chains=tuple(row["chains"] or ()), bounds=bounds)


def _problem_exprs() -> list:
    """Per-row checks; each yields a message or NULL."""
    checks = []
    for kind in TIMESTAMP_PERIODS + DATE_PERIODS:
        start, end = f"{kind}_start", f"{kind}_end"
        checks.append(F.when(F.col(start).isNull(), F.lit(f"{start}: unparsable")))
        checks.append(F.when(F.col(end).isNull(), F.lit(f"{end}: unparsable")))
        checks.append(F.when(F.col(start) > F.col(end), F.lit(f"{start}: after {end}")))
    for name in ("campaign_id", "chain", "token", "distributor", "decimals", "sold_at", "kept_at"):
        checks.append(F.when(F.col(name).isNull(), F.lit(f"{name}: missing")))
    return checks


def load_campaigns(raw: DataFrame) -> DataFrame:
    """The validated, typed campaign table (fails on a bad row)."""
    return load_campaign_set(raw).frame.select(*CAMPAIGN_COLUMNS)
