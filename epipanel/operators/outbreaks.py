"""Outbreaks: episodes per county, reports that distort totals, and weekly reproduction numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.epiweek import as_date
from .calendar import DEFAULT_AS_OF, WEEK
from .entities import canonicalize


def outbreak_episodes(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, as_of=DEFAULT_AS_OF,
                      quiet_days: int = 42, least_cases: int = 3) -> DataFrame:
    """One row per county outbreak; more than ``quiet_days`` without a report end one.

    Reports are summed per county and day before the window, so a county with
    very many reports reaches it as one row per day.
    """
    as_of = F.lit(as_date(as_of))
    rows = (conformed.where((F.col("cases") > 0) & (F.col("report_date") <= as_of))
            .join(dimension.select("state").distinct(), "state", "left_semi"))
    daily = canonicalize(rows, "state", aliases).groupBy("state", "county", "report_date").agg(F.sum("cases").alias("cases"))
    w = Window.partitionBy("state", "county").orderBy("report_date")
    starts = F.coalesce(F.datediff("report_date", F.lag("report_date").over(w)) > quiet_days, F.lit(False))
    numbered = daily.withColumn("_starts", starts.cast("int")).withColumn("_episode", F.sum("_starts").over(w))
    episodes = numbered.groupBy("state", "county", "_episode").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"), F.sum("cases").alias("cases"))
    return episodes.where(F.col("cases") >= least_cases).select(
        "state", "county", "first_date", "last_date", "cases",
        (F.datediff("last_date", "first_date") + 1).alias("days"),
        (F.datediff(as_of, "last_date") <= quiet_days).alias("ongoing"))


def report_limits(conformed: DataFrame, deviations: float = 10.0) -> DataFrame:
    """Per location: the median count of its reports, their spread, and the ``limit`` above which one is outlying.

    Medians are exact: they are taken over each location's distinct counts
    with their frequencies, so a busy location is small before it is shuffled.
    Reports without a location id have no usual count.
    """
    positive = conformed.where((F.col("cases") > 0) & F.col("location_id").isNotNull())
    values = positive.groupBy("location_id", "cases").agg(F.count(F.lit(1)).alias("_n"))
    typical = values.groupBy("location_id").agg(F.percentile("cases", 0.5, F.col("_n")).alias("typical"))
    distance = F.abs(F.col("cases") - F.col("typical"))
    usual = (values.join(typical, "location_id").groupBy("location_id", "typical")
             .agg(F.percentile(distance, 0.5, F.col("_n")).alias("spread")))
    return usual.withColumn("limit", F.col("typical") + deviations * F.greatest("spread", F.lit(1.0)))


def outlying_reports(conformed: DataFrame, deviations: float = 10.0) -> DataFrame:
    """Reports far above their location's median count, measured in median absolute deviations."""
    return conformed.join(report_limits(conformed, deviations), "location_id").where(F.col("cases") > F.col("limit")).select(
        "location_id", "county", "state", "report_date", "cases", "update_ts", "typical", "spread")


def reproduction_numbers(panel: DataFrame, weights=(0.3, 0.6, 0.1), shape: float = 1.0, scale: float = 5.0) -> DataFrame:
    """Per state and week, how many cases each earlier case led to, with its standard deviation.

    ``weights`` say how much of the infections stem from one, two and more
    weeks before. The estimate is the posterior of a gamma prior; it is null
    where no earlier case could have caused any.
    """
    w = Window.partitionBy("state").orderBy(WEEK)
    pressure = sum((share * F.lag("cases", back).over(w) for back, share in enumerate(weights, 1)), F.lit(0.0))
    rows = panel.select("state", WEEK, "cases", pressure.alias("pressure")).where(F.col("pressure").isNotNull())
    rate = F.when(F.col("pressure") > 0, 1 / scale + F.col("pressure"))
    return rows.select("state", WEEK, "cases", "pressure", ((shape + F.col("cases")) / rate).alias("r_mean"),
                       (F.sqrt(shape + F.col("cases")) / rate).alias("r_sd"))
