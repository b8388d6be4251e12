"""Weekly vintages of the panel: what each Sunday's publication showed.

A feed row first appears in vintage V when it was published before V at
00:00 UTC and its week is on V's grid (weeks up to V - 7). Rows are reduced
to increments per (state, week, first vintage), a table bounded by
jurisdictions x weeks x vintages whatever the size of the feed, and every
vintage's cell is the running sum of those increments over vintages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.epiweek import next_vintage
from .calendar import CURRENT_YEAR_END, CURRENT_YEAR_START, WEEK, grid_week_bounds, week_sequence
from .entities import panel_entities
from .panel import counted_rows


def vintage_increments(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, first_vintage,
                       last_vintage, start=CURRENT_YEAR_START, end=CURRENT_YEAR_END) -> DataFrame:
    """Cases per (state, week, vintage in which they first appear), alias merged."""
    first, last = grid_week_bounds(start, end)
    rows = counted_rows(conformed, dimension, aliases, first, last)
    appears = F.greatest(next_vintage("update_ts"), F.date_add(F.col(WEEK), 7), F.lit(first_vintage))
    return (rows.select("state", WEEK, appears.alias("vintage"), "cases")
            .where(F.col("vintage") <= F.lit(last_vintage))
            .groupBy("state", WEEK, "vintage").agg(F.sum("cases").alias("cases")))


def vintage_grid(dimension: DataFrame, aliases: DataFrame, first_vintage, last_vintage,
                 start=CURRENT_YEAR_START, end=CURRENT_YEAR_END) -> DataFrame:
    """Every vintage, panel jurisdiction and week on that vintage's grid."""
    first, last = grid_week_bounds(start, end)
    vintages = week_sequence(first_vintage, last_vintage)
    ents = panel_entities(dimension, aliases).select("state")
    per_vintage = ents.select("state", F.explode(vintages).alias("vintage"))
    stop = F.least(F.date_sub(F.col("vintage"), 7), F.lit(last))
    return per_vintage.select("vintage", "state", F.explode(week_sequence(first, stop)).alias(WEEK))


def panel_vintages(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, first_vintage,
                   last_vintage) -> DataFrame:
    """vintage, state, mmwr_week_start, cases: the panel as of each weekly vintage."""
    inc = vintage_increments(conformed, dimension, aliases, first_vintage, last_vintage)
    grid = vintage_grid(dimension, aliases, first_vintage, last_vintage)
    w = (Window.partitionBy("state", WEEK).orderBy("vintage")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = grid.join(inc, ["vintage", "state", WEEK], "left")
    return joined.select("vintage", "state", WEEK,
                         F.sum(F.coalesce("cases", F.lit(0))).over(w).cast("bigint").alias("cases"))


def vintage_changes(vintages: DataFrame, first_vintage) -> DataFrame:
    """Cells whose count differs from the vintage a week earlier (new weeks start from 0)."""
    prev = vintages.select(F.date_add("vintage", 7).alias("vintage"), "state", WEEK,
                           F.col("cases").alias("previous_cases"))
    cur = vintages.where(F.col("vintage") > F.lit(first_vintage))
    joined = cur.join(prev, ["vintage", "state", WEEK], "left")
    previous = F.coalesce("previous_cases", F.lit(0)).cast("bigint")
    return (joined.select("vintage", "state", WEEK, previous.alias("previous_cases"), "cases",
                          (F.col("cases") - previous).alias("delta"))
            .where(F.col("delta") != 0))


def week_stabilization(final_panel: DataFrame, vintages: DataFrame, last_vintage) -> DataFrame:
    """Per cell, the first vintage from which its count equals the final count for good."""
    final = final_panel.select("state", WEEK, F.col("cases").alias("final"))
    last_off = (vintages.join(final, ["state", WEEK])
                .groupBy("state", WEEK)
                .agg(F.max(F.when(F.col("cases") != F.col("final"), F.col("vintage"))).alias("_last_off")))
    first_vintage = (F.when(F.col("_last_off").isNull(), F.date_add(F.col(WEEK), 7))
                     .when(F.col("_last_off") < F.lit(last_vintage), F.date_add(F.col("_last_off"), 7)))
    return (final.join(last_off, ["state", WEEK], "left")
            .select("state", WEEK, F.col("final").cast("bigint").alias("final"), first_vintage.alias("first_vintage"))
            .select("state", WEEK, "final", "first_vintage",
                    (F.datediff("first_vintage", WEEK) / 7).cast("int").alias("weeks_to_stable")))
