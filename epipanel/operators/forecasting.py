"""Nowcasting and short-term forecasting of national weekly cases.

Recent weeks are incomplete at a cut-off because some reports are published
weeks or months after their date. The nowcast is a chain-ladder estimate
learnt only from rows published before the cut-off: rows are reduced to a
reporting triangle of rows and cases per (week, lag in vintages),
development factors are ratios of cumulative row counts one lag apart over
weeks observed at both lags, and a week's expected late rows (from the
product of the factors from its current lag on) are added at the median
cases of a late row. All steps are aggregations and windows over the
triangle, which is bounded by weeks x lags whatever the size of the feed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.epiweek import next_vintage
from .calendar import CURRENT_YEAR_END, CURRENT_YEAR_START, WEEK, grid_week_bounds
from .lineage import cut_lineage


def published_rows(conformed: DataFrame, dimension: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Rows of known jurisdictions published before ``cutoff``: week, lag and cases.

    The lag of a row is the number of vintages after the week's first one
    (the week's Sunday + 7) at which it is first published, however late.
    """
    known = conformed.join(dimension.select("state").distinct(), "state", "left_semi")
    appears = F.greatest(next_vintage("update_ts"), F.date_add(F.col(WEEK), 7))
    lag = (F.datediff(appears, F.col(WEEK)) / 7 - 1).cast("int")
    return (known.where(F.col(WEEK).isNotNull() & (F.col(WEEK) <= F.lit(cutoff - _dt.timedelta(days=7))))
            .select(WEEK, appears.alias("_appears"), lag.alias("lag"), "cases")
            .where(F.col("_appears") <= F.lit(cutoff))
            .select(WEEK, "lag", "cases"))


def value_counts(rows: DataFrame) -> DataFrame:
    """Rows per (week, lag, cases) of ``published_rows``: one small table both models read.

    Case values are few per week and lag, so this is bounded by weeks x lags
    x distinct values; the triangle and the late-row median are both derived
    from it, and Spark reuses its one exchange for both.
    """
    return rows.groupBy(WEEK, "lag", "cases").agg(F.count(F.lit(1)).alias("n"))


def reporting_triangle(counts: DataFrame) -> DataFrame:
    """Cases and rows per (week, lag) from ``value_counts``."""
    return counts.groupBy(WEEK, "lag").agg(F.sum(F.col("cases") * F.col("n")).alias("cases"),
                                           F.sum("n").alias("reports"))


def late_median(counts: DataFrame) -> DataFrame:
    """One row: the median cases of rows published at lag 1 or later (weighted by row counts)."""
    per_value = counts.where(F.col("lag") >= 1).groupBy("cases").agg(F.sum("n").alias("n"))
    upto = Window.orderBy("cases").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = per_value.select(F.sum("n")).scalar()
    return (per_value.select("cases", F.sum("n").over(upto).alias("_cum"))
            .where(F.col("_cum") * 2 >= total).agg(F.min("cases").alias("median")))


def development_factors(triangle: DataFrame, cutoff: _dt.date, measure: str = "reports") -> DataFrame:
    """lag, factor: ratio of cumulative ``measure`` at lag + 1 to lag over weeks observed at both."""
    # A week has as many lags as vintages have passed since it, so old weeks hold its latest reports.
    lags = F.sequence(F.lit(0), F.greatest(F.floor(F.datediff(F.lit(cutoff), F.col(WEEK)) / 7).cast("int") - 1, F.lit(0)))
    weeks = triangle.select(WEEK).distinct().select(WEEK, F.explode(lags).alias("lag"))
    dense = weeks.join(triangle, [WEEK, "lag"], "left")
    w = Window.partitionBy(WEEK).orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dense.select(WEEK, "lag", F.sum(F.coalesce(measure, F.lit(0))).over(w).alias("cum"))
    nxt = cum.select(WEEK, (F.col("lag") - 1).alias("lag"), F.col("cum").alias("cum_next"))
    # Lag L + 1 of week w is observed at the cut-off when w + 7 * (L + 2) <= cutoff.
    observed = F.date_add(F.col(WEEK), (F.col("lag") + 2) * 7) <= F.lit(cutoff)
    pairs = cum.join(nxt, [WEEK, "lag"]).where(observed)
    return (pairs.groupBy("lag").agg(F.sum("cum").alias("_d"), F.sum("cum_next").alias("_n"))
            .select("lag", F.when(F.col("_d") > 0, F.greatest(F.col("_n") / F.col("_d"), F.lit(1.0)))
                    .otherwise(F.lit(1.0)).alias("factor")))


def nowcast(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, cutoff: _dt.date,
            weeks: int = 8, start=CURRENT_YEAR_START, end=CURRENT_YEAR_END) -> DataFrame:
    """mmwr_week_start, published, nowcast for the ``weeks`` grid weeks before ``cutoff``.

    ``published`` is the national report curve as of the cut-off. Late
    arrivals are rows, not a share of cases: a week made large by a few big
    reports does not get proportionally more late reports. So the chain
    ladder runs on row counts, giving each week's expected late rows, and
    these are valued at the median cases of a late row (lag 1 or more) seen
    before the cut-off; the median, not the mean, because a few huge reports
    would otherwise inflate every week's correction. The nowcast is never
    below ``published``. Aliases are folded into known jurisdictions, so they
    do not change national sums.
    """
    spark = conformed.sparkSession
    # One pass over the feed; the model then works on this small checkpointed table.
    counts = cut_lineage(value_counts(published_rows(conformed, dimension, cutoff)))
    tri = reporting_triangle(counts)
    # Of weeks before the feed began only late rows are known, which would distort the factors.
    begun = counts.agg(F.min(F.date_add(WEEK, (F.col("lag") * 7).cast("int"))).alias("begun")).select("begun").scalar()
    factors = development_factors(tri.where(F.col(WEEK) >= begun), cutoff, "reports")
    # Product of the factors from each lag to the end, as a sum of logs.
    tail = Window.orderBy(F.col("lag").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining = factors.select("lag", F.exp(F.sum(F.log("factor")).over(tail)).alias("remaining"))
    late = late_median(counts).select("median").scalar()
    first, last = grid_week_bounds(start, end, cutoff - _dt.timedelta(days=1))
    lo = max(first, cutoff - _dt.timedelta(days=7 * weeks))
    n = 0 if last is None or last < lo else (last - lo).days // 7 + 1
    targets = spark.range(n).select(F.date_add(F.lit(lo), (F.col("id") * 7).cast("int")).alias(WEEK))
    published = tri.groupBy(WEEK).agg(F.sum("cases").alias("published"), F.sum("reports").alias("reports"))
    lag_now = (F.datediff(F.lit(cutoff), F.col(WEEK)) / 7 - 1).cast("int")
    extra_rows = F.col("reports") * (F.coalesce("remaining", F.lit(1.0)) - 1)
    return (targets.join(published, WEEK, "left")
            .select(WEEK, F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
                    F.coalesce("reports", F.lit(0)).alias("reports"), lag_now.alias("lag"))
            .join(remaining, "lag", "left")
            .select(WEEK, "published",
                    (F.col("published") + F.greatest(extra_rows * F.coalesce(late, F.lit(0.0)), F.lit(0.0)))
                    .cast("double").alias("nowcast")))


def forecast(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, cutoff: _dt.date,
             horizon: int = 4, start=CURRENT_YEAR_START, end=CURRENT_YEAR_END) -> DataFrame:
    """Forecast of national weekly cases for ``horizon`` weeks from ``cutoff``, with 95 % intervals.

    The level is the median of the last four nowcast weeks on a log scale, so
    a single huge report does not move it. The interval comes from how far
    weeks of the whole curve lay from the level known as many weeks before.
    Returns mmwr_week_start, forecast, lower, upper; without any nowcast week
    there is nothing to forecast from and the result is empty.
    """
    curve = nowcast(conformed, dimension, aliases, cutoff, (cutoff - start).days // 7 + 1, start, end)
    last_four = Window.orderBy(WEEK).rowsBetween(-3, 0)  # one row per week of the year
    known = F.sort_array(F.collect_list("y").over(last_four))
    middle = (known[F.floor((F.size(known) - 1) / 2).cast("int")] + known[F.floor(F.size(known) / 2).cast("int")]) / 2
    levels = cut_lineage(curve.select(WEEK, F.log1p("nowcast").alias("y")).withColumn("level", middle))
    ahead = levels.select(F.col(WEEK).alias("_from"), "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn(WEEK, F.date_add("_from", F.col("h") * 7))
    errors = (ahead.join(levels.select(WEEK, "y"), WEEK).groupBy("h")
              .agg(F.sort_array(F.collect_list(F.col("y") - F.col("level"))).alias("e")))  # one per week at most
    latest = ahead.where(F.col("_from") == levels.agg(F.max(WEEK).alias("w")).select("w").scalar())
    # Ranks among n past errors that a new error exceeds on either side with a chance of 2.5 % at most.
    n = F.size("e")
    ranks = F.greatest(F.floor((n + 1) * 0.025), F.lit(1)), F.least(F.ceil((n + 1) * 0.975), n)
    low, high = (F.coalesce(F.try_element_at("e", r.cast("int")), F.lit(0.0)) for r in ranks)
    return latest.join(errors, "h", "left").select(
        WEEK, F.expm1("level").alias("forecast"),
        F.greatest(F.expm1(F.col("level") + F.least(low, F.lit(0.0))), F.lit(0.0)).alias("lower"),
        F.expm1(F.col("level") + F.greatest(high, F.lit(0.0))).alias("upper"))
