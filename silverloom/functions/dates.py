"""Date parsing and calendar cut-offs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverloom.functions.text import normalize_whitespace

# Accepted release-date shapes, tried in order: 'Oct 21, 2008', then 'Oct 2008'
# (first day of the month). The regex guards make each pattern match the whole
# text with a one- or two-digit day and a four-digit year.
RELEASE_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
    (r"^[A-Za-z]{3} [0-9]{4}$", "MMM yyyy"),
)


def parse_date_multi(c: str | Column, formats=RELEASE_DATE_FORMATS) -> Column:
    """Parse text with the first matching format; anything else gives NULL.

    Whitespace is normalised first, so a space-padded day such as
    ``'Oct  1, 2008 '`` parses. Impossible dates (``Feb 30``) give NULL.
    """
    text = normalize_whitespace(c)
    return F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_date(text, fmt)) for shape, fmt in formats]
    )


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The as-of date as a column; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def months_before(as_of: dt.date | str | None, months: int) -> Column:
    """``as_of`` shifted back by whole calendar months, clamped to month end."""
    return F.add_months(as_of_column(as_of), -int(months))


def released_since(release_date: str | Column, as_of, months: int) -> Column:
    """Inclusive lower bound only: dates after ``as_of`` also pass."""
    d = F.col(release_date) if isinstance(release_date, str) else release_date
    return d >= months_before(as_of, months)
