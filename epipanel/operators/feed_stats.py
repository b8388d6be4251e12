"""Descriptive statistics of the report feed: who reports, how late and what is dropped.

All of these are ordinary grouped aggregations over the cleaned feed, so
Spark combines them map-side before the shuffle; a location or jurisdiction
that holds a large share of the rows is reduced to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.epiweek import utc_date, utc_days_between


def unknown_jurisdictions(conformed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Parsed state texts (all dates) that are not exactly a jurisdiction: state, rows, cases."""
    per_state = (conformed.where(F.col("state").isNotNull()).groupBy("state")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("cases").alias("cases")))
    return per_state.join(dimension.select("state"), "state", "left_anti")


def location_activity(conformed: DataFrame, feed: DataFrame) -> DataFrame:
    """Per location_id: rows, first and last update, cleaned case total and name spellings."""
    volume = conformed.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("reports"), F.min("update_ts").alias("first_update"),
        F.max("update_ts").alias("last_update"), F.sum("cases").alias("cases"))
    # Distinct spellings: de-duplicate (location, name) first so the hot
    # location's repeats collapse map-side, then count per location.
    names = (feed.where(F.col("location_name").isNotNull()).select("location_id", "location_name").distinct()
             .groupBy("location_id").agg(F.count(F.lit(1)).alias("name_variants")))
    return (volume.join(names, "location_id", "left")
            .select("location_id", "reports", "first_update", "last_update", "cases",
                    F.coalesce("name_variants", F.lit(0)).cast("bigint").alias("name_variants")))


def publication_delay_days(report_date="report_date", ts="update_ts"):
    """Whole days from the report date to the UTC day of publication."""
    return F.datediff(utc_date(ts), F.col(report_date) if isinstance(report_date, str) else report_date)


def late_report_share(counted: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per state: rows and cases, and those published more than ``late_after_days`` after their date."""
    late = publication_delay_days() > late_after_days
    return counted.groupBy("state").agg(
        F.count(F.lit(1)).alias("reports"), F.count(F.when(late, 1)).alias("late_reports"),
        F.sum("cases").alias("cases"),
        F.coalesce(F.sum(F.when(late, F.col("cases"))), F.lit(0)).cast("bigint").alias("late_cases"),
    ).select("state", "reports", "late_reports", "cases", "late_cases",
             (F.col("late_reports") / F.col("reports")).alias("late_share"))


def reporting_completeness(counted: DataFrame, max_delay: int = 400) -> DataFrame:
    """For each delay d in 0..max_delay: rows and cases published within d days, and their share.

    Rows are first reduced to one partial row per delay (at most
    ``max_delay + 2`` groups), so the running sum over delays works on a
    few hundred rows whatever the size of the feed.
    """
    spark = counted.sparkSession
    delay = F.greatest(publication_delay_days(), F.lit(0))
    per_delay = (counted.select(F.least(delay, F.lit(max_delay + 1)).alias("delay_days"), "cases")
                 .groupBy("delay_days").agg(F.count(F.lit(1)).alias("_n"), F.sum("cases").alias("_c")))
    total = counted.select(F.sum("cases")).scalar()
    days = spark.range(max_delay + 1).select(F.col("id").cast("int").alias("delay_days"))
    w = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (days.join(per_delay, "delay_days", "left")
           .select("delay_days",
                   F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("bigint").alias("reports_published"),
                   F.sum(F.coalesce("_c", F.lit(0))).over(w).cast("bigint").alias("cases_published")))
    return cum.select("delay_days", "reports_published", "cases_published",
                      F.when(total > 0, F.col("cases_published") / total).alias("share"))


def silent_jurisdictions(panel: DataFrame, counted: DataFrame) -> DataFrame:
    """Panel states whose total is 0, with the number of feed rows that count toward them."""
    totals = panel.groupBy("state").agg(F.first("code", ignorenulls=True).alias("code"),
                                        F.sum("cases").alias("_total"))
    rows = counted.groupBy("state").agg(F.count(F.lit(1)).alias("_rows"))
    return (totals.where(F.col("_total") == 0).join(rows, "state", "left")
            .select("state", "code", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("reports")))


def delay_quantiles(counted: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per state: exact row count and approximate quantiles of the delay in days (may be negative).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges them across tasks; its rank error is 1 / ``accuracy``.
    """
    delay = utc_days_between("update_ts", "report_date")
    qs = F.percentile_approx(delay, list(quantiles), accuracy)
    names = ["p" + str(round(q * 100)) for q in quantiles]
    agg = counted.groupBy("state").agg(F.count(F.lit(1)).alias("reports"), qs.alias("_q"))
    return agg.select("state", "reports", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def distinct_per_group(rows: DataFrame, keys, items, name: str) -> DataFrame:
    """Number of distinct ``items`` tuples per ``keys`` group.

    Planned as two aggregations: the (keys, items) tuples are de-duplicated
    map-side first, so a hot group is reduced before its shuffle, and only
    distinct tuples are counted. The count is exact, so it meets any error
    bound an estimate would have to meet.
    """
    return (rows.select(*keys, *items).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def top_locations(conformed: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """Up to ``k`` locations with the most cleaned cases, each holding at least ``min_share`` of all.

    Per-location sums use a partial aggregation, so the hot location is one
    partial row per task; the top ``k`` is taken with a bounded heap per
    partition (``orderBy`` + ``limit`` plans as TakeOrderedAndProject).
    """
    per_loc = conformed.groupBy("location_id").agg(F.sum("cases").alias("cases_estimate"))
    total = conformed.select(F.sum("cases")).scalar()
    top = per_loc.orderBy(F.col("cases_estimate").desc(), F.col("location_id")).limit(k)
    return (top.where(F.col("cases_estimate") >= total * min_share)
            .select("location_id", F.col("cases_estimate").cast("bigint").alias("cases_estimate")))
