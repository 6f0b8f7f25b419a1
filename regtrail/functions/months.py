"""Helpers for ``YYYY-MM`` months, compared as strings. Only the format is checked: 2024-13 passes."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from regtrail.errors import MissingDataError
from regtrail.functions.text import strip_space

MONTH_PATTERN = "20[0-9]{2}-[0-9]{2}"
# Sentinel month for requests that query the current state.
CURRENT = "current"
# Sentinel that replaces the null end month of an open interval in comparisons.
OPEN_END_MONTH = "9998-12"


def require_month(month: str) -> str:
    """Return ``month``, or raise ``ValueError`` if its format is invalid."""
    if not isinstance(month, str) or not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"{month!r} is not a month written as 20YY-MM")
    return month


def parse_as_of(as_of: str | None) -> str | None:
    """Parse a user-supplied as-of month; return ``None`` (current state) if it is empty."""
    return require_month(as_of.strip()) if as_of else None


def select_months(
    months: Iterable[str], start: str | None = None, end: str | None = None
) -> list[str]:
    """Return the sorted months from ``start`` to ``end``, inclusive. Raise if there are none."""
    lower_bound = "" if start is None else require_month(start)
    upper_bound = OPEN_END_MONTH if end is None else require_month(end)
    selected = sorted(month for month in months if lower_bound <= month <= upper_bound)
    if not selected:
        raise MissingDataError(
            f"no published month from {start or 'the first'} to {end or 'now'}"
        )
    return selected


def is_month(text: Column | str) -> Column:
    return F.rlike(text, F.lit(rf"\A{MONTH_PATTERN}\z"))


def as_of_month(as_of: Column | str) -> Column:
    """Parse a request's as-of month: ``CURRENT`` if null or empty, null if malformed."""
    stripped = strip_space(as_of)
    is_unset = F.coalesce(as_of, F.lit("")) == ""
    return F.when(is_unset, CURRENT).when(is_month(stripped), stripped)


def month_of(moment: Column | str) -> Column:
    """Return the month of a date or ``timestamp_ntz``, independent of the session time zone."""
    return month_from_number(F.year(moment) * 12 + F.month(moment) - 1)


def month_number(month: Column | str) -> Column:
    """Convert a month to the number of months since year 0, so subtraction gives a duration."""
    return (
        F.substring(month, 1, 4).cast("int") * 12
        + F.substring(month, 6, 2).cast("int")
        - 1
    )


def month_from_number(number: Column) -> Column:
    """Convert a month number to ``YYYY-MM``; the inverse of :func:`month_number`."""
    return _from_yyyymm(F.floor(number / 12) * 100 + number % 12 + 1)


def months_spanned(first: Column | str, last: Column | str) -> Column:
    """Count the calendar months from ``first`` to ``last``, inclusive."""
    return month_number(last) - month_number(first) + 1


def min_month(month: Column | str) -> Column:
    """Aggregate to the earliest month. Integers allow a hash aggregate; strings force a sort."""
    return _from_yyyymm(F.min(_to_yyyymm(month)))


def max_month(month: Column | str) -> Column:
    """Aggregate to the latest month; see :func:`min_month`."""
    return _from_yyyymm(F.max(_to_yyyymm(month)))


def _to_yyyymm(month: Column | str) -> Column:
    return F.replace(month, F.lit("-")).cast("int")


def _from_yyyymm(yyyymm: Column) -> Column:
    return F.overlay(yyyymm.cast("string"), F.lit("-"), 5, 0)
