"""Business-unit bands of platform types.

A platform type has two digits: the tens digit is the channel group and the
units digit the channel.  Each business unit owns a closed range of types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business unit name and its inclusive platform-type range.
BANDS: tuple[tuple[str, int, int], ...] = (
    ("unit1", 11, 14),
    ("unit2", 21, 24),
    ("unit3", 31, 34),
)


def band_of(platform_type: Column, bands=BANDS) -> Column:
    """The business unit whose range holds the type; NULL outside every band."""
    expr = None
    for unit, lo, hi in bands:
        cond = platform_type.between(lo, hi)
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return expr


def band_types(business_unit: Column, bands=BANDS) -> Column:
    """Array of the platform types of a unit (exact name match); NULL for others."""
    expr = None
    for unit, lo, hi in bands:
        cond = business_unit == F.lit(unit)
        types = F.sequence(F.lit(lo), F.lit(hi))
        expr = F.when(cond, types) if expr is None else expr.when(cond, types)
    return expr


def is_placeholder(platform_type: Column) -> Column:
    """True when the decimal digits of the type contain a 0 (10, 20, 30, 40)."""
    return platform_type.cast("string").contains("0")
