"""Exact decimal money expressions.

All arithmetic stays in Spark decimals with explicit widths, so that products
are exact (never cut to 6 places) and sums and ratios round exactly once, half
away from zero. Python floats are never used: they would turn decimals into
doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a discount multiplier: 1 - d/100 for any decimal(5,2) percentage.
FACTOR_TYPE = "decimal(6,4)"
# Wide enough for every bigint quantity.
QUANTITY_TYPE = "decimal(19,0)"
# Sums enter ratios as decimal(18,2), which keeps 22 decimal places in the
# quotient so that the final rounding to cents is the only rounding.
RATIO_DIVIDEND_TYPE = "decimal(18,2)"

PERCENT = Decimal("0.01")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_factor(discount: str | Column) -> Column:
    """Multiplier left after a percent discount: 1 - d/100, not clamped."""
    return (F.lit(1) - _col(discount) * F.lit(PERCENT)).cast(FACTOR_TYPE)


def as_quantity(quantity: str | Column) -> Column:
    """A quantity as an exact decimal factor of a money product."""
    return _col(quantity).cast(QUANTITY_TYPE)


def line_value(price: str | Column, quantity: str | Column, *discounts: str | Column) -> Column:
    """Exact price x quantity x (1 - d/100) for every discount given.

    With one discount the result is exact for any bigint quantity. Any NULL factor makes the term NULL, so sums skip it.
    """
    value = _col(price) * as_quantity(quantity)
    for d in discounts:
        value = value * keep_factor(d)
    return value


def fitted(x: str | Column, target: str) -> Column:
    """``x`` as the decimal type ``target``; a value that does not fit fails the job, with or without ANSI mode."""
    fits = _col(x).isNull() | _col(x).try_cast(target).isNotNull()
    return F.when(fits, _col(x).try_cast(target)).otherwise(F.raise_error(F.lit(f"a sum does not fit {target}")).cast(target))


def round2(x: str | Column) -> Column:
    """Round to cents, halves away from zero."""
    return F.round(_col(x), 2)


def ratio2(dividend: str | Column, divisor: str | Column) -> Column:
    """dividend / divisor rounded once to cents; NULL when the divisor is 0 or NULL."""
    return F.round(F.try_divide(_col(dividend).cast(RATIO_DIVIDEND_TYPE), _col(divisor)), 2)
