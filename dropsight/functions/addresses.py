"""Address and hash normalisation.

Curated tables hold addresses as ``0x`` hex text in mixed (checksum) or
lower case; ledger tables hold raw bytes.  Every comparison happens on the
lower-case ``0x`` text form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The burn address: "0x" followed by 40 zeros.
ZERO_ADDRESS = "0x" + "0" * 40


def lower_text(col: Column | str) -> Column:
    """Lower-case hex text; NULL stays NULL."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def hex_text(col: Column | str) -> Column:
    """Bytes as ``0x`` plus lower-case hex; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.lit("0x"), F.lower(F.hex(c))))
