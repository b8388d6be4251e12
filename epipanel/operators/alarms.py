"""Counties that stand out: weeks above what past seasons lead one to expect, and spans against the national course."""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .calendar import CURRENT_YEAR_END, CURRENT_YEAR_START, DEFAULT_AS_OF, WEEK, grid_week_bounds
from .outbreaks import report_limits
from .panel import counted_rows

FIRST_SEASON = _dt.date(2023, 1, 1)
WEEKS_PER_YEAR = 52.18


def county_weeks(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, first, last) -> DataFrame:
    """Per state, county and week with reports: all ``cases``, and ``usual_cases`` without outlying reports."""
    rows = counted_rows(conformed, dimension, aliases, first, last).join(report_limits(conformed), "location_id", "left")
    outlying = F.coalesce(F.col("cases") > F.col("limit"), F.lit(False))
    return rows.groupBy("state", "county", WEEK).agg(
        F.sum("cases").alias("cases"), F.sum(F.when(outlying, 0).otherwise(F.col("cases"))).alias("usual_cases"))


def season_terms(t):
    """Intercept, trend and one yearly wave at week ``t``, for a number or a column."""
    angle = t * (2 * math.pi / WEEKS_PER_YEAR)
    lib = F if isinstance(t, Column) else math
    return [F.lit(1.0) if isinstance(t, Column) else 1.0, t, lib.sin(angle), lib.cos(angle)]


def county_alarms(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, as_of=DEFAULT_AS_OF, past_weeks: int = 104,
                  least_cases: int = 3, deviations: float = 1.96) -> DataFrame:
    """Judged weeks in which a county has more cases than its own past seasons predict.

    All counties share the weeks of the fit, weeks without reports being zero,
    so the least-squares solution is the same matrix times four sums over each
    county's reports. One aggregation fits every county at once.
    """
    first, last = grid_week_bounds(CURRENT_YEAR_START, CURRENT_YEAR_END, as_of)
    weeks = county_weeks(conformed, dimension, aliases, FIRST_SEASON, last)
    design = np.array([season_terms(float(t)) for t in range(past_weeks)])
    inverse = np.linalg.inv(design.T @ design)
    terms = season_terms((F.datediff(WEEK, F.lit(FIRST_SEASON)) / 7).cast("double"))
    past = weeks.where(F.col(WEEK) < F.lit(FIRST_SEASON + _dt.timedelta(weeks=past_weeks)))
    sums = past.groupBy("state", "county").agg(
        *[F.sum(F.col("usual_cases") * x).alias(f"s{k}") for k, x in enumerate(terms)],
        F.sum(F.col("usual_cases") * F.col("usual_cases").cast("double")).alias("squares"))
    weights = [sum((float(inverse[k, m]) * F.col(f"s{m}") for m in range(4)), F.lit(0.0)) for k in range(4)]
    explained = sum((w * F.col(f"s{k}") for k, w in enumerate(weights)), F.lit(0.0))
    fits = sums.select("state", "county", *[w.alias(f"w{k}") for k, w in enumerate(weights)],
                       F.sqrt(F.greatest(F.col("squares") - explained, F.lit(0.0)) / (past_weeks - 4)).alias("spread"))
    judged = weeks.where(F.col(WEEK).between(F.lit(first), F.lit(last)) & (F.col("cases") >= least_cases))
    expected = F.coalesce(sum((F.col(f"w{k}") * x for k, x in enumerate(terms)), F.lit(0.0)), F.lit(0.0))
    return (judged.join(fits, ["state", "county"], "left").withColumn("expected", expected)
            .withColumn("upper", F.col("expected") + deviations * F.coalesce("spread", F.lit(0.0)))
            .where(F.col("cases") > F.col("upper") + 0.001).select("state", "county", WEEK, "cases", "expected", "upper"))


def best_span(cases: np.ndarray, before: np.ndarray, through: np.ndarray, places: np.ndarray, total: int) -> tuple | None:
    """First and last position, cases, expected cases and score of a county's most unusual span; None if none stands out.

    ``before`` and ``through`` are national running totals ahead of and up to
    each of the county's weeks, so every span is two subtractions.
    """
    ends = np.cumsum(cases)
    count = ends[None, :] - (ends - cases)[:, None]
    expected = ends[-1] * (through[None, :] - before[:, None]) / total
    rest, rest_expected = total - count, total - expected
    with np.errstate(divide="ignore", invalid="ignore"):
        score = count * np.log(count / expected) + np.where(rest > 0, rest * np.log(rest / rest_expected), 0.0)
    score = np.where((count > expected) & np.triu(np.ones_like(count, bool)), score, 0.0)
    if not score.max() > 0:
        return None
    starts, stops = np.nonzero(score == score.max())
    at = min(range(len(starts)), key=lambda k: (places[stops[k]] - places[starts[k]], starts[k]))
    i, j = int(starts[at]), int(stops[at])
    return i, j, int(count[i, j]), float(expected[i, j]), float(score[i, j])


def unusual_county_spans(conformed: DataFrame, dimension: DataFrame, aliases: DataFrame, first=FIRST_SEASON,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per county, the run of weeks whose cases exceed the national course most, by a likelihood ratio.

    A county is one row with its weeks as arrays, which the calendar bounds.
    Only weeks with cases can begin or end the best span. Counties are dealt to
    a set number of tasks: their weeks are few bytes to shuffle, but many more
    as arrays, so tasks sized by shuffled bytes would hold too many.
    """
    _, last = grid_week_bounds(first, as_of, as_of)
    weeks = (county_weeks(conformed, dimension, aliases, first, last).where("usual_cases > 0")
             .select("state", "county", WEEK, F.col("usual_cases").alias("cases")))
    running = Window.orderBy(WEEK)  # one row per week of the calendar
    nation = (weeks.groupBy(WEEK).agg(F.sum("cases").alias("week_cases")).withColumn("through", F.sum("week_cases").over(running))
              .select(WEEK, "through", (F.col("through") - F.col("week_cases")).alias("before")))
    total = nation.agg(F.max("through").alias("total"))
    place = F.datediff(WEEK, F.lit(first)).cast("bigint").alias("place")
    tasks = conformed.sparkSession.sparkContext.defaultParallelism * 8
    counties = weeks.join(F.broadcast(nation), WEEK).repartition(tasks, "state", "county").groupBy("state", "county").agg(
        F.sort_array(F.collect_list(F.struct(place, WEEK, "cases", "before", "through"))).alias("w"))

    @F.arrow_udf("struct<i: long, j: long, cases: long, expected: double, score: double>")
    def search(cases: pa.Array, before: pa.Array, through: pa.Array, places: pa.Array, totals: pa.Array) -> pa.Array:
        names = ("i", "j", "cases", "expected", "score")
        found = [best_span(*[np.array(c.as_py(), np.int64) for c in row[:4]], row[4].as_py())
                 for row in zip(cases, before, through, places, totals)]
        return pa.array([f and dict(zip(names, f)) for f in found],
                        pa.struct([(n, pa.float64() if n in names[3:] else pa.int64()) for n in names]))

    best = (counties.crossJoin(F.broadcast(total))  # a single row
            .select("state", "county", F.col(f"w.{WEEK}").alias("weeks"),
                    search(F.col("w.cases"), F.col("w.before"), F.col("w.through"), F.col("w.place"), F.col("total")).alias("s")))
    return best.where("s is not null").select(
        "state", "county", F.get("weeks", F.col("s.i").cast("int")).alias("first_week"),
        F.get("weeks", F.col("s.j").cast("int")).alias("last_week"), "s.cases", "s.expected", "s.score")
