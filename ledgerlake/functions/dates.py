"""Dates: strict ISO reads, day-first free-text reporting dates, half-years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col_or_name, strip_ws
from ledgerlake.schemas import MONTH_NAMES


def iso_date(c: Column | str) -> Column:
    """Text that is exactly YYYY-MM-DD (white space around ignored) as a date."""
    t = strip_ws(col_or_name(c))
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


_FULL = "(" + "|".join(m.lower() for m in MONTH_NAMES) + ")"
_ABBR = "(" + "|".join(m[:3].lower() for m in MONTH_NAMES) + ")"

# Accepted reporting-date forms, tried in order: the exact shape of the
# (trimmed, lower-cased) text, and the pattern that reads it. Day and month
# may have one or two digits; 'yy' reads as 20YY.
_DATE_FORMS = [
    ("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (f"^[0-9]{{1,2}} {_FULL} [0-9]{{4}}$", "d MMMM yyyy"),
    (f"^[0-9]{{1,2}} {_ABBR} [0-9]{{4}}$", "d MMM yyyy"),
    ("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    ("^[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}$", "d.M.yyyy"),
    ("^[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{2}$", "d.M.yy"),
    (f"^{_FULL} [0-9]{{1,2}}, [0-9]{{4}}$", "MMMM d, yyyy"),
    (f"^{_ABBR} [0-9]{{1,2}}, [0-9]{{4}}$", "MMM d, yyyy"),
]


def normalize_date(c: Column | str) -> Column:
    """Read a free-text reporting date with a fixed day-first list of forms.

    Accepted (month names English, full or three-letter, any case):
    YYYY-MM-DD, D Month YYYY, D/M/YYYY, D.M.YYYY, D.M.YY (20YY) and
    Month D, YYYY. Day and month may have one or two digits. An impossible
    date or any other text gives null. Each form is a shape check plus one
    strict date pattern, which keeps the generated code small.
    """
    t = F.lower(strip_ws(col_or_name(c)))
    return F.coalesce(*[F.when(t.rlike(shape), F.try_to_date(t, fmt)) for shape, fmt in _DATE_FORMS])


def day_first_date(c: Column | str) -> Column:
    """DD/MM/YYYY text (one or two digit day and month) as a date."""
    t = strip_ws(col_or_name(c))
    return F.when(t.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))


def filing_route_date(balance_sheet_date: Column, period_end: Column, fallback: Column) -> Column:
    """Date a filing is stored under: balance-sheet date, else period end, else fallback.

    Each candidate is parsed on its own before falling back, so an unreadable
    balance-sheet date does not hide a good period end.
    """
    return F.coalesce(iso_date(balance_sheet_date), normalize_date(period_end), fallback)


def half_of(d: Column) -> Column:
    """'H1' for January to June, 'H2' for July to December."""
    return F.when(F.month(d) <= 6, F.lit("H1")).otherwise(F.lit("H2"))


def half_index(year: Column, half: Column) -> Column:
    """Ordinal of a half-year: 2*year, plus one for H2."""
    return year * 2 + F.when(half == "H2", 1).otherwise(0)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def half_for(value: dt.date | str) -> tuple[int, str]:
    """(year, half) of a calendar date."""
    d = as_date(value)
    return d.year, ("H1" if d.month <= 6 else "H2")


def recent_halves(as_of: dt.date | str, count: int = 4) -> list[tuple[int, str]]:
    """The half of ``as_of`` and the ``count - 1`` halves before it."""
    year, half = half_for(as_of)
    index = year * 2 + (1 if half == "H2" else 0)
    return [(i // 2, "H1" if i % 2 == 0 else "H2") for i in range(index, index - count, -1)]
