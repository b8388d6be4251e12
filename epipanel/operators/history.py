"""Checks and conformance of the yearly case history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_blanks, title_case
from .entities import canonicalize, merged_baseline


def _match_key(c):
    return F.lower(strip_blanks(c))


def history_sum_mismatch(history: DataFrame) -> DataFrame:
    """History rows whose total differs from locally acquired plus imported (nulls as 0)."""
    expected = F.coalesce("indigenous", F.lit(0)) + F.coalesce("imported", F.lit(0))
    return (history.select("state", "year", "indigenous", "imported", "cases", expected.cast("bigint").alias("expected"))
            .where(~F.col("cases").eqNullSafe(F.col("expected"))))


def conformed_history(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """History rows matched to the dimension ignoring case and surrounding blanks."""
    dim = dimension.select(F.col("state").alias("_dim"), F.col("code").alias("_code"),
                           _match_key("state").alias("_key"))
    rows = history.select("state", "year", "indigenous", "imported", "cases", _match_key("state").alias("_key"))
    return rows.join(dim, "_key").select(F.col("_dim").alias("state"), "year", "indigenous", "imported", "cases",
                                         F.col("_code").alias("code"))


def history_key_mismatch(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """History rows not spelt exactly as a title-case jurisdiction, with a suggestion."""
    titles = dimension.select(title_case("state").alias("_title")).distinct()
    loose = dimension.select(F.col("state").alias("suggestion"), _match_key("state").alias("_key"))
    off = history.join(titles, history["state"] == titles["_title"], "left_anti")
    return (off.withColumn("_key", _match_key("state")).join(loose, "_key", "left")
            .select("state", "year", "suggestion"))


def history_vs_baseline(history: DataFrame, dimension: DataFrame, baseline: DataFrame, aliases: DataFrame,
                        year: int = 2024) -> DataFrame:
    """Latest history year against the merged baseline per jurisdiction."""
    hist = (conformed_history(history, dimension).where(F.col("year") == year)
            .groupBy("state").agg(F.sum("cases").alias("history_cases")))
    dim = dimension.select(F.col("state").alias("_dim"), _match_key("state").alias("_key"))
    base = (merged_baseline(baseline, aliases).withColumn("_key", _match_key("state"))
            .join(dim, "_key").groupBy(F.col("_dim").alias("state")).agg(F.sum("base_cases").alias("base_cases")))
    both = hist.join(base, "state", "full")
    agree = F.coalesce(F.col("history_cases") == F.col("base_cases"), F.lit(False))
    return both.select("state", F.col("history_cases").cast("bigint"), F.col("base_cases").cast("bigint"),
                       agree.alias("agree"))


def long_run_series(history: DataFrame, dimension: DataFrame, aliases: DataFrame, panel: DataFrame,
                    year: int = 2025) -> DataFrame:
    """Yearly cases per jurisdiction, the history up to ``year`` and then the panel's total.

    ``last_as_high`` is the latest earlier year with at least as many cases,
    ``rank`` the year's place among all of the jurisdiction's years. Years
    that the history lacks give no row.
    """
    past = canonicalize(conformed_history(history, dimension).where(F.col("year") < year), "state", aliases)
    current = panel.select("state", F.lit(year).alias("year"), "cases")
    yearly = (past.select("state", F.col("year").cast("int").alias("year"), "cases").unionByName(current)
              .groupBy("state", "year").agg(F.sum("cases").cast("bigint").alias("cases")))
    states = Window.partitionBy("state")
    before = states.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    earlier = yearly.withColumn("_before", F.collect_list(F.struct("year", "cases")).over(before))  # one entry a year
    as_high = F.filter("_before", lambda y: y["cases"] >= F.col("cases"))
    return earlier.select("state", "year", "cases", F.array_max(F.transform(as_high, lambda y: y["year"])).alias("last_as_high"),
                          F.rank().over(states.orderBy(F.desc("cases"))).alias("rank"))
