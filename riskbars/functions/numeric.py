"""Numeric rules for prices and percentages.

Prices are held as ``decimal(20, 9)``.  A percentage of x/y at d places is the
quotient rounded to 9 places, times 100, rounded to d places half away from zero,
and NULL when y is 0 or NULL.  Decimal arithmetic keeps every step exact, so two
engines agree to the last digit.  Logarithms, standard deviations and powers are
computed in double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(20, 9)
_RATIO = T.DecimalType(29, 9)
_INF = float("inf")


def decimal_type(scale: int) -> T.DecimalType:
    """The output type of a value rounded to ``scale`` places."""
    return T.DecimalType(20, scale)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite (never NULL itself)."""
    c = _c(col)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF)), F.lit(False))


def price(col: Column | str) -> Column:
    """A raw double as ``decimal(20, 9)``, rounded half away from zero; NULL unless finite.

    An out-of-range price makes the cast fail under ANSI mode instead of turning NULL.
    """
    c = _c(col)
    return F.when(is_finite(c), c.cast(PRICE))


def ratio9(x: Column, y: Column) -> Column:
    """x / y in decimal, rounded to 9 places; NULL when y is 0 or NULL."""
    return F.round(F.try_divide(x, y), 9).cast(_RATIO)


def pct(x: Column, y: Column, places: int) -> Column:
    """Percentage of x / y at ``places`` places by the rule in the module docstring."""
    return F.round(ratio9(x, y) * F.lit(100).cast(T.DecimalType(3, 0)), places).cast(decimal_type(places))


def round_half_up(col: Column | str, places: int) -> Column:
    """Round a double half away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_c(col), places)


def exact_mean(col: Column | str, places: int, in_scale: int = 4) -> Column:
    """Aggregate: exact decimal mean of the non-NULL values of a column, rounded to ``places``.

    The values are first taken as decimals of ``in_scale`` places (they are already
    rounded to that many), summed exactly and divided with at least 12 places of
    scale, so the final rounding sees the true mean even when it is an exact tie.
    """
    d = _c(col).cast(T.DecimalType(20, in_scale))
    return F.round(F.try_divide(F.sum(d), F.count(d)), places)
