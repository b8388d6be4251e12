"""Stored panel cells: (state, week, cases) sums that later rows are added into.

The stored table never holds more than jurisdictions x weeks rows, whatever
the size of the feed, and every update is an aggregation of the new rows
(map-side partial sums) unioned with the stored cells and summed again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.calendar import CURRENT_YEAR_END, CURRENT_YEAR_START, DEFAULT_AS_OF, WEEK, grid_week_bounds
from ..operators.cleaning import conform_report_feed
from ..operators.panel import counted_rows, panel_from_cells, weekly_counts
from ..sources.store import CommittedTable

CELL_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField(WEEK, T.DateType()),
    T.StructField("cases", T.LongType()),
])


def new_cells(feed_rows: DataFrame, dimension: DataFrame, aliases: DataFrame, start=CURRENT_YEAR_START,
              end=CURRENT_YEAR_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Panel cell sums of some raw feed rows (rows that do not count are dropped)."""
    first, last = grid_week_bounds(start, end, as_of)
    rows = counted_rows(conform_report_feed(feed_rows), dimension, aliases, first, last)
    return weekly_counts(rows.select("state", WEEK, "cases"))


def add_cells(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored cells plus new ones, summed per (state, week)."""
    return (stored.select("state", WEEK, "cases").unionByName(added.select("state", WEEK, "cases"))
            .groupBy("state", WEEK).agg(F.sum("cases").cast("bigint").alias("cases")))


class PanelStore:
    """The stored cells of one panel, committed version by version."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = CommittedTable(spark, root)

    def cells(self) -> DataFrame:
        """Cells of the last committed version (empty before the first)."""
        return self.table.read(CELL_SCHEMA)

    def add(self, feed_rows: DataFrame, dimension: DataFrame, aliases: DataFrame,
            cutoff: _dt.datetime | None = None, batch_id: int | None = None) -> int:
        """Add the cells of ``feed_rows`` and commit them with their cutoff or batch id."""
        merged = add_cells(self.cells(), new_cells(feed_rows, dimension, aliases))
        return self.table.commit(merged, cutoff=cutoff, batch_id=batch_id)

    def panel(self, dimension: DataFrame, aliases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
        """The dense panel of the committed cells."""
        return panel_from_cells(self.cells(), dimension, aliases, as_of=as_of)


def refresh_panel(store: PanelStore, feed: DataFrame, dimension: DataFrame, aliases: DataFrame,
                  cutoff: _dt.datetime | None = None) -> int:
    """Add the feed rows published after the last committed cutoff (up to ``cutoff``).

    Without ``cutoff`` the run takes every newer row and commits the latest
    publication time it saw. Rows at or before the committed cutoff are never
    read again, a run whose cutoff is not newer changes nothing, and a run that
    stops before its commit is simply repeated. Returns the stored version.
    """
    last = store.table.latest_commit()
    since = last["cutoff"] if last else None
    rows = feed if since is None else feed.where(F.col("update_ts") > F.lit(since))
    if cutoff is not None:
        rows = rows.where(F.col("update_ts") <= F.lit(cutoff))
    else:
        cutoff = rows.agg(F.max("update_ts")).first()[0] or since
    if since is not None and _naive(cutoff) <= _naive(since):
        return last["version"]
    return store.add(rows, dimension, aliases, cutoff=cutoff)


def _naive(moment: _dt.datetime) -> _dt.datetime:
    """The moment in local time without a zone, as Spark returns timestamps."""
    return moment.astimezone().replace(tzinfo=None) if moment.tzinfo else moment
