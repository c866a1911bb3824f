"""Casts and review ratios.

Casts do not depend on the session's ANSI setting: the lenient cast validates
the text itself and the strict cast raises explicitly on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"

_RANGES = {
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_lenient(c: str | Column, to: str = "smallint") -> Column:
    """Integer text to ``to``; anything else, including padding, decimals and
    out-of-range values, gives NULL and never an error."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(to))


def fits(c: str | Column, to: str) -> Column:
    """True when a non-NULL integer value fits ``to`` (NULL stays NULL)."""
    lo, hi = _RANGES[to]
    return _col(c).between(lo, hi)


def cast_strict(c: str | Column, to: str = "int", what: str = "value") -> Column:
    """Narrow an integer column; a value that does not fit fails the job."""
    c = _col(c)
    lo, hi = _RANGES[to]
    message = F.concat(F.lit(f"{what} does not fit {to}: "), c.cast("string"))
    return F.when(c.isNull() | c.between(lo, hi), c.cast(to)).otherwise(
        F.raise_error(message).cast(to)
    )


def fill_null(c: str | Column, value, to: str) -> Column:
    """Replace NULL with ``value`` of type ``to``."""
    return F.coalesce(_col(c), F.lit(value).cast(to))


def total_reviews(positive: str | Column = "positive", negative: str | Column = "negative") -> Column:
    """positive + negative in 64 bits, so the sum never overflows."""
    return _col(positive).cast("long") + _col(negative).cast("long")


def safe_ratio(positive: str | Column = "positive", negative: str | Column = "negative") -> Column:
    """positive / (positive + negative) as a double; NULL when there are no reviews."""
    return F.try_divide(_col(positive).cast("double"), total_reviews(positive, negative).cast("double"))


def percent_of_total(positive: str | Column = "positive", negative: str | Column = "negative") -> Column:
    """positive * 100 / (positive + negative) as a double; NULL when there are no reviews."""
    return F.try_divide(
        _col(positive).cast("double") * F.lit(100.0),
        total_reviews(positive, negative).cast("double"),
    )
