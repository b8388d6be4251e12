"""Epidemiological week calendars and entity-by-week grids.

Weeks are generated with ``sequence`` inside each row and exploded, so a grid
of entities by weeks needs no join: every entity row carries its own weeks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.epiweek import (as_date, epi_week, epi_year, epi_year_start, py_epi_year_start,
                                 py_week_start)

WEEK = "mmwr_week_start"

# The current epi year of the published panel and its defaults.
CURRENT_YEAR_START = _dt.date(2024, 12, 29)
CURRENT_YEAR_END = _dt.date(2025, 12, 27)
DEFAULT_AS_OF = _dt.date(2026, 3, 31)


def last_grid_week(start, end, as_of=None) -> _dt.date | None:
    """Last Sunday on or before the earlier of ``as_of`` and ``end``; None if before ``start``."""
    start, end = as_date(start), as_date(end)
    stop = min(end, as_date(as_of)) if as_of is not None else end
    last = py_week_start(stop)
    return last if last >= start else None


def grid_week_bounds(start=CURRENT_YEAR_START, end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF):
    """(first, last) Sundays of the grid, or (first, None) when it is empty."""
    start = as_date(start)
    first = start if start == py_week_start(start) else py_week_start(start) + _dt.timedelta(days=7)
    return first, last_grid_week(first, end, as_of)


def weeks_between(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """The Sundays from ``first`` to ``last``, both included."""
    start = py_week_start(first + _dt.timedelta(days=6))
    return [start + _dt.timedelta(days=n) for n in range(0, (last - start).days + 1, 7)]


def week_sequence(first, last) -> Column:
    """Array of the Sundays from ``first`` to ``last``; empty when ``last < first``.

    Accepts Python dates or date columns. Guarded, because ``sequence`` fails
    on a descending range with a positive step.
    """
    f = F.lit(first) if isinstance(first, _dt.date) else first
    la = F.lit(last) if isinstance(last, _dt.date) else last
    return F.when(f <= la, F.sequence(f, la, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>"))


def grid_weeks(spark: SparkSession, start=CURRENT_YEAR_START, end=CURRENT_YEAR_END,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per grid week: the Sundays from ``start`` to the last one by ``min(as_of, end)``."""
    first, last = grid_week_bounds(start, end, as_of)
    n = 0 if last is None else (last - first).days // 7 + 1
    return spark.range(n).select(F.date_add(F.lit(first), (F.col("id") * 7).cast("int")).alias(WEEK))


def entity_week_grid(entities: DataFrame, start=CURRENT_YEAR_START, end=CURRENT_YEAR_END,
                     as_of=DEFAULT_AS_OF, key: str = "state") -> DataFrame:
    """Every distinct entity crossed with every grid week, carrying the entity's columns."""
    first, last = grid_week_bounds(start, end, as_of)
    if last is None:
        weeks = F.array().cast("array<date>")
    else:
        weeks = week_sequence(first, last)
    other = [c for c in entities.columns if c != key]
    return entities.dropDuplicates([key]).select(key, F.explode(weeks).alias(WEEK), *other)


def epi_week_calendar(periods: DataFrame, as_of=None, year_col: str = "epi_year",
                      end_col: str | None = None) -> DataFrame:
    """All week starts of each epi year in ``periods``, cut at ``as_of``.

    ``periods`` has one row per epi year; ``end_col`` optionally names a last
    day for the year (a null end means the true end of the epi year, so
    53-week years keep week 53). Returns epi_year, epi_week, mmwr_week_start.
    """
    year = F.col(year_col).cast("int")
    start = epi_year_start(year)
    true_end = F.date_sub(epi_year_start(year + 1), 1)
    stop = true_end if end_col is None else F.coalesce(F.col(end_col).cast("date"), true_end)
    if as_of is not None:
        stop = F.least(stop, F.lit(as_date(as_of)))
    last = F.date_sub(stop, F.dayofweek(stop) - 1)
    weeks = periods.select(F.explode(week_sequence(start, last)).alias(WEEK)).distinct()
    return weeks.select(epi_year(WEEK).alias("epi_year"), epi_week(WEEK).alias("epi_week"), WEEK)


def epi_year_weeks(spark: SparkSession, years, as_of=None) -> DataFrame:
    """Calendar of the given epi years (an iterable of ints), cut at ``as_of``."""
    years = list(years)
    periods = spark.range(len(years)).select(
        F.element_at(F.array(*[F.lit(int(y)) for y in years]), (F.col("id") + 1).cast("int")).alias("epi_year"))
    return epi_week_calendar(periods, as_of=as_of)


def epi_year_bounds(year: int | None = None) -> tuple[_dt.date, _dt.date]:
    """First and last day of epi year ``year``; without one, of the current panel."""
    if year is None:
        return CURRENT_YEAR_START, CURRENT_YEAR_END
    return py_epi_year_start(year), py_epi_year_start(year + 1) - _dt.timedelta(days=1)
