"""dropsight: token-airdrop analytics on Apache Spark.

The library measures what a token airdrop did on chain: how much of each
day's activity the claims were, how many recipients sent their tokens on or
kept them, how much of the distributed amount was retained, daily price and
gas statistics, and how two data providers compare.  Every job is a
DataFrame plan built from Spark's own operators, so Catalyst prunes columns,
pushes filters into the Parquet scans and plans the shuffles.

Layout:

- ``functions``  column expressions: addresses, time parsing, units, ratios
- ``sources``    declared input schemas, readers, cleaning and ingest jobs
- ``operators``  reusable DataFrame -> DataFrame analytic building blocks
- ``plans``      the named analyses, one function per report
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

from dropsight.session import ensure_utc, get_or_create_session

__all__ = ["ensure_utc", "get_or_create_session"]
