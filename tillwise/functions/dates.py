"""Calendar helpers."""

from __future__ import annotations

from bisect import bisect_left
from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.literals import array_literal


def purchase_day() -> Column:
    """Return the purchase date, failing the job on null because it would make recency incorrect."""
    return F.coalesce(
        "purchase_date", F.raise_error("A purchase line has no purchase_date.")
    )


def days_between(end_date: date, start_col: Column | str) -> Column:
    """Return the number of days from ``start_col`` to ``end_date``, negative if the start is after the end."""
    return F.datediff(F.lit(end_date), start_col)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(date_col, "month")


def month_ends(
    start_date: date, end_date: date, months: Sequence[int] = range(1, 13)
) -> list[date]:
    """Return the month-end dates for ``months`` in the inclusive date range. Raise ValueError if there are none."""
    years = range(start_date.year, end_date.year + 1)
    candidates = [
        date(year, month, monthrange(year, month)[1])
        for year in years
        for month in months
    ]
    if not (
        dates_in_range := [
            month_end for month_end in candidates if start_date <= month_end <= end_date
        ]
    ):
        raise ValueError(f"No period ends between {start_date} and {end_date}.")
    return dates_in_range


def quarter_ends(start_date: date, end_date: date) -> list[date]:
    """Return the calendar quarter-end dates in the inclusive date range."""
    return month_ends(start_date, end_date, months=(3, 6, 9, 12))


def next_date_index(dates: Sequence[date], date_col: Column | str) -> Column:
    """Return the index of the first date on or after ``date_col``, or null. ``dates`` must be sorted ascending."""
    span_days = (dates[-1] - dates[0]).days
    index_by_offset = [
        bisect_left(dates, dates[0] + timedelta(days=offset))
        for offset in range(span_days + 1)
    ]
    return F.get(
        array_literal(index_by_offset, "int"),
        F.greatest(-days_between(dates[0], date_col), F.lit(0)),
    )
