"""Panel cells with reports that were lost only because their place name is missing or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_blanks
from .calendar import CURRENT_YEAR_END, CURRENT_YEAR_START, DEFAULT_AS_OF, WEEK, entity_week_grid, grid_week_bounds
from .entities import canonicalize, panel_entities


def recovered_panel(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, start=CURRENT_YEAR_START,
                    end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per panel cell: its cases, and the reports and cases that can be given back to it.

    A name that only has blanks around it is trimmed. A report without a
    jurisdiction gets the one that most reports of its location name. Other
    names stay out. The feed is reduced to location, name and week before
    anything is joined, so a busy location is small by then.
    """
    first, last = grid_week_bounds(start, end, as_of)
    cells = conformed.groupBy("location_id", "state", WEEK).agg(F.sum("cases").alias("cases"), F.count(F.lit(1)).alias("reports"))
    known = dimension.select(F.col("state").alias("known")).distinct()
    usual = (cells.join(known, F.col("state") == F.col("known")).groupBy("location_id", "state").agg(F.sum("reports").alias("n"))
             .groupBy("location_id").agg(F.min(F.struct(-F.col("n"), "state"))["state"].alias("usual")))
    named = (cells.where(F.col(WEEK).between(F.lit(first), F.lit(last)))
             .join(known, strip_blanks("state") == F.col("known"), "left").join(usual, "location_id", "left"))
    lost = ~F.coalesce(F.col("state") == F.col("known"), F.lit(False))
    placed = named.select(F.coalesce("known", F.when(F.col("state").isNull(), F.col("usual"))).alias("state"), WEEK,
                          lost.alias("lost"), "cases", "reports").where("state is not null")
    facts = canonicalize(placed, "state", aliases).groupBy("state", WEEK).agg(
        F.sum(F.when(~F.col("lost"), F.col("cases"))).alias("cases"), F.sum(F.when(F.col("lost"), F.col("reports"))).alias("reports"),
        F.sum(F.when(F.col("lost"), F.col("cases"))).alias("back"))
    grid = entity_week_grid(panel_entities(dimension, aliases), start, end, as_of).select("state", WEEK)
    cases, reports, back = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("cases", "reports", "back"))
    return grid.join(facts, ["state", WEEK], "left").select(
        "state", WEEK, cases.alias("cases"), reports.alias("recovered_reports"), back.alias("recovered_cases"),
        (cases + back).alias("total_cases"))
