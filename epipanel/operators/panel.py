"""Jurisdiction-by-week panels and what is derived from them.

The panel is built sum-first: the feed is cleaned per row, filtered to known
jurisdictions and grid weeks, reduced with a partial (map-side) aggregation
to at most jurisdictions x weeks cells, and only then joined onto the
zero-filled grid. The grid itself is generated per jurisdiction with
``sequence``, so no side of any join grows with the feed except the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.epiweek import epi_week, epi_year, py_epi_year_end, py_epi_year_start
from .calendar import (CURRENT_YEAR_END, CURRENT_YEAR_START, DEFAULT_AS_OF, WEEK, entity_week_grid,
                       grid_week_bounds, weeks_between)
from .cleaning import conform_report_feed
from .entities import canonicalize, panel_entities


def weekly_counts(df: DataFrame, keys=("state",), week: str = WEEK, value: str = "cases") -> DataFrame:
    """Sum of ``value`` per keys and week; repeated rows all count."""
    return df.groupBy(*keys, week).agg(F.sum(value).alias(value))


def densify(facts: DataFrame, grid: DataFrame, keys, value: str = "cases") -> DataFrame:
    """Left-join facts onto the grid: empty cells become 0, facts off the grid drop out."""
    joined = grid.join(facts, list(keys), "left")
    cols = [F.col(c) for c in grid.columns] + [F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)]
    return joined.select(*cols)


def counted_rows(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, first, last) -> DataFrame:
    """Cleaned feed rows that count in the panel, with the alias merged into its canonical.

    A row counts when its parsed state is exactly a dimension state and its
    week lies in [first, last]. The dimension filter is a semi join against a
    small table, so it runs map-side before any shuffle.
    """
    if last is None:
        return conformed.where(F.lit(False))
    # A list names the week once, where two bounds would parse the date of every row twice.
    in_period = conformed.where(F.col(WEEK).isin(weeks_between(first, last)))
    known = in_period.join(dimension.select("state").distinct(), "state", "left_semi")
    return canonicalize(known, "state", aliases)


def weekly_panel(feed: DataFrame, dimension: DataFrame, aliases: DataFrame, start=CURRENT_YEAR_START,
                 end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF, conformed: DataFrame | None = None) -> DataFrame:
    """Dense panel: state, mmwr_week_start, cases, code for every jurisdiction and grid week."""
    first, last = grid_week_bounds(start, end, as_of)
    rows = counted_rows(conformed if conformed is not None else conform_report_feed(feed),
                        dimension, aliases, first, last)
    facts = weekly_counts(rows.select("state", WEEK, "cases"))
    grid = entity_week_grid(panel_entities(dimension, aliases), start, end, as_of)
    return densify(facts, grid, ["state", WEEK]).select("state", WEEK, "cases", "code")


def panel_from_cells(cells: DataFrame, dimension: DataFrame, aliases: DataFrame, start=CURRENT_YEAR_START,
                     end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dense panel from already-summed (state, week, cases) cells (stored or streamed)."""
    grid = entity_week_grid(panel_entities(dimension, aliases), start, end, as_of)
    return densify(cells.select("state", WEEK, "cases"), grid, ["state", WEEK]).select("state", WEEK, "cases", "code")


def report_curve(panel: DataFrame) -> DataFrame:
    """National weekly series: total cases per panel week, zero weeks included."""
    return panel.groupBy(WEEK).agg(F.sum("cases").alias("cases"))


def entity_totals(panel: DataFrame) -> DataFrame:
    """Per panel state: code, total cases and the number of weeks with cases."""
    return panel.groupBy("state").agg(
        F.first("code", ignorenulls=True).alias("code"),
        F.sum("cases").alias("cases"),
        F.count(F.when(F.col("cases") > 0, 1)).cast("int").alias("weeks_with_cases"))


def multi_year_panel(feed: DataFrame, dimension: DataFrame, aliases: DataFrame, years=(2023, 2024, 2025, 2026),
                     as_of=DEFAULT_AS_OF, conformed: DataFrame | None = None) -> DataFrame:
    """Dense panel over every week of the given (consecutive) epi years, cut at ``as_of``.

    Full epi years keep all their 52 or 53 weeks; rows are counted as in
    ``weekly_panel``. Adds epi_year and epi_week to each cell.
    """
    first = py_epi_year_start(min(years))
    end = py_epi_year_end(max(years))
    first, last = grid_week_bounds(first, end, as_of)
    rows = counted_rows(conformed if conformed is not None else conform_report_feed(feed),
                        dimension, aliases, first, last)
    facts = weekly_counts(rows.select("state", WEEK, "cases"))
    grid = entity_week_grid(panel_entities(dimension, aliases), first, end, as_of)
    panel = densify(facts, grid, ["state", WEEK])
    return panel.select("state", epi_year(WEEK).alias("epi_year"), epi_week(WEEK).alias("epi_week"), WEEK,
                        "cases", "code")


def epi_year_totals(multi_panel: DataFrame) -> DataFrame:
    """Per state and epi year: total cases and the number of calendar weeks."""
    return multi_panel.groupBy("state", "epi_year").agg(
        F.first("code", ignorenulls=True).alias("code"), F.sum("cases").alias("cases"),
        F.count(F.lit(1)).cast("int").alias("weeks")).select("state", "code", "epi_year", "cases", "weeks")


def county_week_counts(feed: DataFrame, dimension: DataFrame, aliases: DataFrame, start=CURRENT_YEAR_START,
                       end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF, conformed: DataFrame | None = None) -> DataFrame:
    """Cases and report rows per (state, county, week) among rows that count in the panel."""
    first, last = grid_week_bounds(start, end, as_of)
    rows = counted_rows(conformed if conformed is not None else conform_report_feed(feed),
                        dimension, aliases, first, last)
    return rows.groupBy("state", "county", WEEK).agg(F.sum("cases").alias("cases"),
                                                     F.count(F.lit(1)).alias("reports"))


def sparse_weekly_counts(conformed: DataFrame) -> DataFrame:
    """Cases and rows per parsed state text and week over the whole feed, no grid."""
    return (conformed.where(F.col("state").isNotNull() & F.col(WEEK).isNotNull())
            .groupBy("state", WEEK).agg(F.sum("cases").alias("cases"), F.count(F.lit(1)).alias("reports")))


def cumulative_panel(panel: DataFrame) -> DataFrame:
    """Running total of each state's cases through each grid week."""
    w = Window.partitionBy("state").orderBy(WEEK).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.select("state", WEEK, "cases", F.sum("cases").over(w).alias("cumulative_cases"))


def rolling_cases(panel: DataFrame, weeks: int = 4) -> DataFrame:
    """Cases over each week and the ``weeks - 1`` before it; weeks before the grid are absent."""
    span = (weeks - 1) * 7
    w = (Window.partitionBy("state").orderBy(F.unix_date(F.col(WEEK)))
         .rangeBetween(-span, 0))
    return panel.select("state", WEEK, F.sum("cases").over(w).alias(f"cases_{weeks}w"),
                        F.count(F.lit(1)).over(w).cast("int").alias("weeks_in_window"))


def weekly_top(panel: DataFrame, k: int = 5) -> DataFrame:
    """Per week, states with cases ranked by cases (ties share a rank), rank <= k."""
    w = Window.partitionBy(WEEK).orderBy(F.col("cases").desc())
    return (panel.where(F.col("cases") > 0)
            .select(WEEK, "state", "cases", F.rank().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= k))


def growth_rates(panel: DataFrame, last_week, weeks: int = 8) -> DataFrame:
    """Least-squares slope of ln(1 + cases) over each state's ``weeks`` grid weeks up to ``last_week``.

    Weeks are numbered x = 0..weeks-1 in time order. The slope comes from the
    sums n, sum x, sum y, sum xy and sum x^2 of one aggregation (0 when all y
    are equal); the doubling time is ln 2 / slope for positive slopes.
    """
    first_week = last_week - _dt.timedelta(days=7 * (weeks - 1))
    x = (F.datediff(F.col(WEEK), F.lit(first_week)) / 7).cast("double")
    y = F.log1p(F.col("cases").cast("double"))
    data = panel.where(F.col(WEEK).between(F.lit(first_week), F.lit(last_week)))
    agg = data.groupBy("state").agg(
        F.sum("cases").alias("cases_8w"), F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_sx"),
        F.sum(y).alias("_sy"), F.sum(x * y).alias("_sxy"), F.sum(x * x).alias("_sxx"),
        F.max(y).alias("_ymax"), F.min(y).alias("_ymin"))
    denom = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(F.col("_ymax") == F.col("_ymin"), F.lit(0.0)).otherwise(
        (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom)
    return agg.select("state", "cases_8w", slope.alias("growth")).select(
        "state", "cases_8w", "growth",
        F.when(F.col("growth") > 0, F.log(F.lit(2.0)) / F.col("growth")).alias("doubling_weeks"))
