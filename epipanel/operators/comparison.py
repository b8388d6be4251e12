"""Period comparisons: base against current totals with trend glyphs and percent change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import round_half_even
from ..functions.text import title_case
from .entities import canonicalize

# Trend glyphs: up (U+25B2), down (U+25BC), unchanged (U+279D).
UP, DOWN, FLAT = "▲", "▼", "➝"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_change(base, current, places: int = 4) -> Column:
    """(current - base) / base * 100, rounded half to even; NULL when base is 0 or NULL."""
    b, c = _col(base), _col(current)
    raw = (c - b).cast("double") / b.cast("double") * 100.0
    return F.when(b.isNotNull() & (b != 0), round_half_even(raw, places))


def change_indicator(base, current) -> Column:
    """Up, down or unchanged glyph of current against base; NULL when base is NULL."""
    b, c = _col(base), _col(current)
    return F.when(b.isNull(), F.lit(None).cast("string")).when(c > b, UP).when(c < b, DOWN).otherwise(FLAT)


def align_to_baseline(baseline: DataFrame, current: DataFrame, key: str, value: str) -> DataFrame:
    """Left join current totals onto the baseline; missing current totals become 0."""
    joined = baseline.join(current, key, "left")
    return joined.select(*[F.col(f"`{c}`") for c in baseline.columns],
                         F.coalesce(F.col(f"`{value}`"), F.lit(0)).cast("bigint").alias(value))


def period_comparison(panel: DataFrame, baseline: DataFrame, aliases: DataFrame,
                      base_label: str = "2024 Cases", current_label: str = "2025 Cases",
                      state_col: str = "state", base_col: str = "base_cases") -> DataFrame:
    """Per baseline jurisdiction: State, base, current, Change Indicator, Percent Change.

    Both sides are keyed by the title-case name; the baseline's aliased names
    are folded into their canonical one first. Jurisdictions only in the panel
    are left out, baseline ones without panel rows get 0.
    """
    current = (panel.groupBy(title_case("state").alias("State"))
               .agg(F.sum("cases").alias(current_label)))
    base = baseline.select(title_case(state_col).alias("State"), F.col(base_col).alias(base_label))
    base = canonicalize(base, "State", aliases).groupBy("State").agg(F.sum(base_label).cast("bigint").alias(base_label))
    both = align_to_baseline(base, current, "State", current_label)
    return both.select(
        "State", F.col(f"`{base_label}`"), F.col(f"`{current_label}`"),
        change_indicator(f"`{base_label}`", f"`{current_label}`").alias("Change Indicator"),
        percent_change(f"`{base_label}`", f"`{current_label}`").alias("Percent Change"))


def year_over_year(year_totals: DataFrame, years=(2024, 2025, 2026)) -> DataFrame:
    """Each state's epi-year total against the year before, with glyph and percent change.

    The year before comes from a ``lag`` over each state's few yearly rows,
    so the totals are computed once rather than joined to themselves.
    """
    w = Window.partitionBy("state").orderBy("epi_year")
    prev = F.when(F.lag("epi_year").over(w) == F.col("epi_year") - 1, F.lag("cases").over(w))
    rows = year_totals.select("state", "epi_year", "cases", prev.alias("_prev")).where(
        F.col("epi_year").isin(list(years)))
    base = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return rows.select(
        title_case("state").alias("state"), F.col("epi_year").cast("int").alias("epi_year"),
        base.alias("base_cases"), F.col("cases").cast("bigint").alias("current_cases"),
        change_indicator(base, "cases").alias("change_indicator"),
        percent_change(base, "cases").alias("percent_change"))


def summary_vs_feed(latest_metrics: DataFrame, panel: DataFrame, source: str = "national",
                    metric: str = "total_cases") -> DataFrame:
    """One row: the latest published total of ``source`` against the panel total."""
    pub = latest_metrics.where((F.col("source") == source) & (F.col("metric") == metric))
    total = pub.select(F.max(F.col("value").cast("bigint"))).scalar()
    doc = pub.select(F.max("doc_id")).scalar()
    feed = panel.agg(F.sum("cases").cast("bigint").alias("feed_total"))
    return (feed.select(total.alias("summary_total"), doc.alias("summary_doc_id"), "feed_total")
            .select("summary_total", "summary_doc_id", "feed_total",
                    (F.col("feed_total") - F.col("summary_total")).alias("difference")))


def onset_vs_report(report: DataFrame, latest_onset: DataFrame, source: str = "national") -> DataFrame:
    """Full outer join by week of the report curve and one feed's latest onset curve."""
    onset = latest_onset.where(F.col("source") == source).select("mmwr_week_start",
                                                                  F.col("cases").alias("onset_cases"))
    rep = report.select("mmwr_week_start", F.col("cases").alias("report_cases"))
    return rep.join(onset, "mmwr_week_start", "full").select(
        "mmwr_week_start", F.col("report_cases").cast("bigint"), F.col("onset_cases").cast("bigint"),
        (F.col("report_cases") - F.col("onset_cases")).cast("bigint").alias("difference"))
