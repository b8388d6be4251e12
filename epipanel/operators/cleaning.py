"""Row-level cleaning of the raw report feed.

Each raw row keeps its identity; cleaning only adds typed columns. Every
expression is a built-in, so these run as one pipelined, codegen'd scan stage
and Catalyst prunes whatever a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.epiweek import epi_week, epi_year, utc_date, week_start
from ..functions.parsing import clean_count, finite_decimal, parse_report_date
from ..functions.text import split_parts
from .calendar import CURRENT_YEAR_END, CURRENT_YEAR_START, DEFAULT_AS_OF, WEEK, grid_week_bounds

LOCATION_SEP = ", "


def location_parts(name_col="location_name", sep: str = LOCATION_SEP):
    """(parts, county, state) columns of a location name split on every ``sep``.

    Nothing is trimmed. State is set only when there are exactly two parts;
    both are upper-cased with full Unicode case mapping. They are cut out by
    plain text search, as splitting compiles its pattern for every row.
    """
    name = F.col(name_col) if isinstance(name_col, str) else name_col
    pieces = split_parts(name, sep)
    n = F.when(pieces.isNotNull(), F.size(pieces))
    first = F.substring_index(name, sep, 1)
    rest = F.substr(name, F.length(first) + len(sep) + 1)
    state = F.when(F.contains(name, F.lit(sep)) & ~F.contains(rest, F.lit(sep)), F.upper(rest))
    return n.cast("int"), F.upper(first), state


def conform_report_feed(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed view of every feed row: county, state, report date, epi week, clean count.

    Returns location_id, county, state, report_date, mmwr_week_start, cases and
    update_ts; ``keep_raw`` also keeps the four raw text columns.
    """
    _, county, state = location_parts()
    report_date = parse_report_date("date")
    raw = [c for c in ("location_name", "location_type", "date", "value") if keep_raw]
    return feed.select(
        "location_id",
        county.alias("county"),
        state.alias("state"),
        report_date.alias("report_date"),
        week_start(report_date).alias(WEEK),
        clean_count("value").alias("cases"),
        "update_ts",
        *raw,
    )


def split_location(feed: DataFrame, sep: str = LOCATION_SEP) -> DataFrame:
    """location_id, location_name, parts, county, state for every feed row."""
    parts, county, state = location_parts("location_name", sep)
    return feed.select("location_id", "location_name", parts.alias("parts"), county.alias("county"),
                       state.alias("state"))


def parse_report_dates(feed: DataFrame) -> DataFrame:
    """Each distinct non-null date text, its parsed date and how many rows use it."""
    return (feed.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("date_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("date_text", parse_report_date("date_text").alias("report_date"), "rows"))


def clean_count_table(feed: DataFrame) -> DataFrame:
    """Each distinct value text (null included), its clean count and row count."""
    return (feed.groupBy(F.col("value").alias("value_text")).agg(F.count(F.lit(1)).alias("rows"))
            .select("value_text", clean_count("value_text").alias("cases"), "rows"))


def assign_epi_weeks(conformed: DataFrame) -> DataFrame:
    """Each distinct valid report date with its week start, epi year and week number."""
    dates = conformed.where(F.col("report_date").isNotNull()).select("report_date").distinct()
    ws = week_start("report_date")
    return dates.select("report_date", ws.alias(WEEK), epi_year(ws).alias("epi_year"),
                        epi_week(ws).alias("epi_week"))


def quarantine_reasons(feed: DataFrame, dimension: DataFrame, start=CURRENT_YEAR_START,
                       end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every raw row with the first reason it cannot count, or a null reason.

    Reasons in order: no_state, unknown_state, bad_date, out_of_period,
    bad_value (the row still counts, as 0).
    """
    first, last = grid_week_bounds(start, end, as_of)
    _, _, state = location_parts()
    report_date = parse_report_date("date")
    known = dimension.select(F.col("state").alias("_known")).distinct()
    # Below the join each text is parsed once; above it, a filter on the reason would parse it again.
    rows = feed.select(*feed.columns, state.alias("_state"), week_start(report_date).alias("_week"),
                       finite_decimal("value").isNotNull().alias("_readable"))
    rows = rows.join(known, rows["_state"] == known["_known"], "left")
    in_grid = F.lit(False) if last is None else F.col("_week").between(F.lit(first), F.lit(last))
    reason = (F.when(F.col("_state").isNull(), "no_state")
              .when(F.col("_known").isNull(), "unknown_state")
              .when(F.col("_week").isNull(), "bad_date")
              .when(~in_grid, "out_of_period")
              .when(~F.col("_readable"), "bad_value"))
    return rows.select(*feed.columns, reason.alias("reason"))


def feed_quarantine(feed: DataFrame, dimension: DataFrame, start=CURRENT_YEAR_START,
                    end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows that cannot count in the panel, or that carry an unreadable count."""
    return quarantine_reasons(feed, dimension, start, end, as_of).where(F.col("reason").isNotNull())


def reports_dated_after_publication(feed: DataFrame) -> DataFrame:
    """Rows whose report date is after the UTC day they were published."""
    report_date = parse_report_date("date")
    published = utc_date("update_ts")
    ahead = F.datediff(report_date, published)
    return (feed.select("location_id", "location_name", "date", report_date.alias("report_date"), "update_ts",
                        ahead.alias("days_ahead"))
            .where(F.col("days_ahead") >= 1))
