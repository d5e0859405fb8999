"""Money, ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed in exact decimal cents; DECIMAL(18,2) per value, sums widen to 28 digits.
MONEY = "decimal(18,2)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NaN is a missing value: turn it into null so aggregates skip it."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def money(col: str | Column) -> Column:
    """A currency amount as exact cents (NaN and null become null)."""
    return nan_to_null(col).cast(MONEY)


def money_sum(col: str | Column) -> Column:
    """Exact sum of currency amounts, returned as a double; null when there are no values."""
    return F.sum(money(col)).cast("double")


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals: scale, rint, unscale."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den in doubles, null when den is zero or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def percent(num: str | Column, den: str | Column, places: int | None = 2) -> Column:
    """num over den times 100, rounded half to even (``places=None`` keeps it unrounded)."""
    pct = safe_ratio(num, den) * F.lit(100.0)
    return pct if places is None else round_half_even(pct, places)


def at_least(x: str | Column, threshold: float) -> Column:
    """x >= threshold, with a missing x giving false."""
    return F.coalesce(_c(x) >= F.lit(threshold), F.lit(False))
