"""Exact amounts, unit scaling, thresholds and guarded percentages.

Amounts are summed and compared as decimals so that, for example, claims of
0.1 and 0.2 tokens followed by a send of 0.3 count as a full sale; they are
converted to doubles only for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal types used for amounts.  Base units fit decimal(38,0); scaled
# token amounts are taken as exact decimals with 18 places.
BASE_UNITS = DecimalType(38, 0)
SCALED_UNITS = DecimalType(38, 18)

# A share is taken with all 17 digits of its shortest decimal form, as a whole
# number of 10^-17; shares stay below 100.
_SHARE_PLACES = 17
_LIMB = DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(col: Column | str, scale: int) -> Column:
    """An amount as an exact decimal with ``scale`` places (0 = base units)."""
    return _col(col).cast(DecimalType(38, scale))


def _whole(number: int) -> Column:
    return F.lit(str(number)).cast(DecimalType(len(str(number)), 0))


def _limbs(amount: Column, scale: int) -> tuple[Column, Column, int]:
    """An amount as (high, low) whole numbers with amount = high * base + low, and the base."""
    if scale:
        base = 10 ** scale
        high = F.floor(amount).cast(_LIMB)
        low = ((amount % 1).cast(DecimalType(scale, scale)) * _whole(base)).cast(_LIMB)
        return high, low, base
    base = 10 ** 19
    low = (amount % _whole(base)).cast(_LIMB)
    return ((amount - low) / _whole(base)).cast(_LIMB), low, base


def _product(amount: Column, scale: int, factor: Column) -> Column:
    """``amount * factor`` in two parts that compare like the exact product.

    The product can have 57 digits, more than one decimal holds, so the amount
    is multiplied in two parts with a carry.
    """
    high, low, base = _limbs(amount, scale)
    lower = (low * factor).cast(BASE_UNITS)
    rest = (lower % _whole(base)).cast(_LIMB)
    carry = ((lower - rest) / _whole(base)).cast(_LIMB)
    return F.struct(((high * factor).cast(BASE_UNITS) + carry).cast(BASE_UNITS).alias("high"),
                    rest.alias("low"))


def _sides(sent: Column | str, received: Column | str, share: Column | str,
           scale: int) -> tuple[Column, Column]:
    """``sent`` and ``share * received`` on the same exact scale."""
    kind = DecimalType(38, scale)
    parts = (_col(share).cast(DecimalType(19, _SHARE_PLACES))
             * _whole(10 ** _SHARE_PLACES)).cast(DecimalType(19, 0))
    return (_product(_col(sent).cast(kind), scale, _whole(10 ** _SHARE_PLACES)),
            _product(_col(received).cast(kind), scale, parts))


def at_least_share(sent: Column | str, received: Column | str, share: Column | str,
                   scale: int = 0) -> Column:
    """``sent >= share * received`` evaluated exactly (NULL when an input is NULL)."""
    left, right = _sides(sent, received, share, scale)
    known = _col(sent).isNotNull() & _col(received).isNotNull() & _col(share).isNotNull()
    return F.when(known, left >= right)


def at_most_share(sent: Column | str, received: Column | str, share: Column | str,
                  scale: int = 0) -> Column:
    """``sent <= share * received`` evaluated exactly (NULL when an input is NULL)."""
    left, right = _sides(sent, received, share, scale)
    known = _col(sent).isNotNull() & _col(received).isNotNull() & _col(share).isNotNull()
    return F.when(known, left <= right)


def to_units(amount: Column | str, decimals: Column | str | int) -> Column:
    """An exact amount divided by ``10^decimals``, as a double (NULL stays NULL)."""
    power = F.lit(10.0 ** decimals) if isinstance(decimals, int) else F.pow(F.lit(10.0), _col(decimals))
    return _col(amount).cast("double") / power


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator * 100 / denominator`` as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))
