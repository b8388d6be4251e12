"""Epidemiological (MMWR) week arithmetic as Spark column expressions.

Weeks run Sunday to Saturday. Week 1 of an epi year is the week that contains
4 January, so the epi year of a week is the calendar year of its Wednesday.
Everything here is a plain built-in expression and stays inside whole-stage
codegen; nothing depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d) -> Column:
    """The Sunday on or before date ``d``: a week before the next one. ``d`` may be costly, so it occurs once."""
    return F.date_sub(F.next_day(_col(d), "SUN"), 7)


def epi_year(week_start_col) -> Column:
    """Epi year of a week start: the calendar year of that week's Wednesday."""
    return F.year(F.date_add(_col(week_start_col), 3))


def epi_week(week_start_col) -> Column:
    """Week number 1..53 within the epi year of a week start."""
    mid = F.date_add(_col(week_start_col), 3)
    return (F.floor((F.dayofyear(mid) - 1) / 7) + 1).cast("int")


def epi_year_start(year) -> Column:
    """First day (a Sunday) of epi year ``year``: the week holding 4 January."""
    return week_start(F.make_date(_col(year) if not isinstance(year, int) else F.lit(year), F.lit(1), F.lit(4)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_days_between(ts, d) -> Column:
    """Days from date ``d`` at 00:00 UTC to timestamp ``ts``, as a double."""
    return (F.unix_micros(_col(ts)) - F.unix_date(_col(d)).cast("long") * MICROS_PER_DAY) / MICROS_PER_DAY


def next_vintage(ts) -> Column:
    """First weekly vintage (a Sunday, 00:00 UTC) strictly after timestamp ``ts``.

    A row published at ``ts`` is part of vintage V exactly when ``ts < V``;
    the smallest such Sunday is the Sunday after the UTC day's week start.
    """
    return F.date_add(week_start(utc_date(ts)), 7)


# Python-side helpers for plan constants (period bounds, defaults).

def py_week_start(d: _dt.date) -> _dt.date:
    """The Sunday on or before ``d``."""
    return d - _dt.timedelta(days=(d.weekday() + 1) % 7)


def py_epi_year_start(year: int) -> _dt.date:
    """First Sunday of epi year ``year``."""
    return py_week_start(_dt.date(year, 1, 4))


def py_epi_year_end(year: int) -> _dt.date:
    """Last day (a Saturday) of epi year ``year``."""
    return py_epi_year_start(year + 1) - _dt.timedelta(days=1)


def as_date(value) -> _dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
