"""Batch jobs: each reads a folder of tables and returns one product as a DataFrame.

Every job has the signature ``job(spark, tables_dir, **params)``. The jobs
only wire the inputs to operators with the published defaults; the data work
itself lives in ``epipanel.operators``. Nothing is collected to the driver
except where noted (the column list of the wide summary table, which is the
small set of distinct metric names).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.epiweek import as_date
from ..operators import calendar as cal
from ..operators import checks, cleaning, comparison, curves, entities, feed_stats, history, metrics, panel
from ..operators import alarms, archive, forecasting, graphs, outbreaks, recovery, vintages
from ..operators.calendar import CURRENT_YEAR_END, CURRENT_YEAR_START, DEFAULT_AS_OF, WEEK
from ..sources import sinks
from ..sources.store import CommittedTable, run_folder
from ..streaming.cells import PanelStore, refresh_panel
from .inputs import Inputs, landed_documents

# Default weekly cut-off of the nowcast and forecast jobs (a Sunday).
DEFAULT_NOWCAST_VINTAGE = _dt.date(2025, 10, 5)
# First and last weekly vintage of the published panel.
FIRST_VINTAGE = _dt.date(2025, 1, 5)
LAST_VINTAGE = _dt.date(2026, 3, 29)


def _inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return Inputs(spark, tables_dir)


def _counted(inp: Inputs, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned feed rows that count in the current-year panel, alias merged."""
    first, last = cal.grid_week_bounds(CURRENT_YEAR_START, CURRENT_YEAR_END, as_of)
    return panel.counted_rows(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases, first, last)


# Feed cleaning --------------------------------------------------------------

def conform_report_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned view of every raw feed row."""
    return cleaning.conform_report_feed(_inputs(spark, tables_dir).feed)


def split_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County and jurisdiction of every raw location name, with the number of parts."""
    return cleaning.split_location(_inputs(spark, tables_dir).feed)


def parse_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw date text with its calendar date (or null) and row count."""
    return cleaning.parse_report_dates(_inputs(spark, tables_dir).feed)


def clean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw count text with its clean count and row count."""
    return cleaning.clean_count_table(_inputs(spark, tables_dir).feed)


def assign_epi_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid report date with its week start, epi year and week number."""
    return cleaning.assign_epi_weeks(conform_report_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw feed rows that cannot count in the panel or carry an unreadable count."""
    inp = _inputs(spark, tables_dir)
    return cleaning.feed_quarantine(inp.feed, inp.dimension, as_of=as_of)


def reports_dated_after_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose report date lies after their UTC publication day."""
    return cleaning.reports_dated_after_publication(_inputs(spark, tables_dir).feed)


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows identical in every column, with their number of copies."""
    return checks.duplicate_reports(_inputs(spark, tables_dir).feed)


# Jurisdictions ----------------------------------------------------------------

def title_case_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display titles of the jurisdictions."""
    return entities.title_case_labels(_inputs(spark, tables_dir).dimension)


def canonicalize_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed jurisdiction text with its canonical name and dimension membership."""
    inp = _inputs(spark, tables_dir)
    return entities.canonical_entity_map(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases)


def alias_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alias followed through the rules to its final name."""
    return entities.alias_resolution(_inputs(spark, tables_dir).aliases)


def merged_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior-year baseline with aliases folded into their canonical jurisdiction."""
    inp = _inputs(spark, tables_dir)
    return entities.merged_baseline(inp.baseline, inp.aliases)


def unknown_jurisdictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed jurisdiction texts that the panel drops, with rows and cases."""
    inp = _inputs(spark, tables_dir)
    return feed_stats.unknown_jurisdictions(cleaning.conform_report_feed(inp.feed), inp.dimension)


def fuzzy_jurisdiction_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown jurisdiction texts matched to the one known name within two edits."""
    inp = _inputs(spark, tables_dir)
    return entities.fuzzy_jurisdiction_match(cleaning.conform_report_feed(inp.feed), inp.dimension)


def location_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location codes grouped transitively through shared normalised place names."""
    inp = _inputs(spark, tables_dir)
    return graphs.location_identity_groups(entities.location_places(cleaning.conform_report_feed(inp.feed)))


def location_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location code: update volume, publication span, cases and name spellings."""
    inp = _inputs(spark, tables_dir)
    return feed_stats.location_activity(cleaning.conform_report_feed(inp.feed), inp.feed)


# Panels -----------------------------------------------------------------------

def jurisdiction_week_grid(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every jurisdiction crossed with every grid week, before counts are attached."""
    dim = _inputs(spark, tables_dir).dimension
    return cal.entity_week_grid(dim, as_of=as_of).select("state", WEEK, "code")


def weekly_panel(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, year: int | None = None) -> DataFrame:
    """Dense jurisdiction-by-week panel of the current (or a given) epi year, aliases merged."""
    inp = _inputs(spark, tables_dir)
    return panel.weekly_panel(inp.feed, inp.dimension, inp.aliases, *cal.epi_year_bounds(year), as_of=as_of)


def report_curve(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """National weekly series of reported cases, zero weeks included."""
    return panel.report_curve(weekly_panel(spark, tables_dir, as_of))


def panel_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the panel that occur more than once (none for a correct panel)."""
    return checks.duplicate_keys(weekly_panel(spark, tables_dir))


def sparse_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and rows per parsed jurisdiction text and week over the whole feed."""
    return panel.sparse_weekly_counts(conform_report_feed(spark, tables_dir))


def county_week_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and rows per county and week among rows that count in the panel."""
    inp = _inputs(spark, tables_dir)
    return panel.county_week_counts(inp.feed, inp.dimension, inp.aliases)


def jurisdiction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-year totals per jurisdiction and the number of weeks with cases."""
    return panel.entity_totals(weekly_panel(spark, tables_dir)).select("state", "code", "cases",
                                                                        "weeks_with_cases")


def multi_year_panel(spark: SparkSession, tables_dir: str, years=(2023, 2024, 2025, 2026),
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dense panel over every week of several epi years."""
    inp = _inputs(spark, tables_dir)
    return panel.multi_year_panel(inp.feed, inp.dimension, inp.aliases, years=years, as_of=as_of)


def recovered_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-year panel with the reports that only a missing or malformed place name kept out."""
    inp = _inputs(spark, tables_dir)
    return recovery.recovered_panel(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases)


def epi_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per jurisdiction and epi year from the multi-year panel."""
    return panel.epi_year_totals(multi_year_panel(spark, tables_dir))


def cumulative_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each jurisdiction's cases through the weeks of the year."""
    return panel.cumulative_panel(weekly_panel(spark, tables_dir))


def rolling_four_week_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases over each week and the three before it, per jurisdiction."""
    return panel.rolling_cases(weekly_panel(spark, tables_dir), weeks=4)


def weekly_top_jurisdictions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per week, the jurisdictions with the most cases, ranked with shared ranks for ties."""
    return panel.weekly_top(weekly_panel(spark, tables_dir), k)


def weekly_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent exponential growth rate and doubling time per jurisdiction."""
    _, last = cal.grid_week_bounds()
    return panel.growth_rates(weekly_panel(spark, tables_dir), last, weeks=8)


def silent_jurisdictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdictions with no counted case this year, with their counted feed rows."""
    inp = _inputs(spark, tables_dir)
    return feed_stats.silent_jurisdictions(weekly_panel(spark, tables_dir), _counted(inp))


def late_report_share(spark: SparkSession, tables_dir: str, late_after_days: int = 30) -> DataFrame:
    """Share of each jurisdiction's count published more than a month after its date."""
    return feed_stats.late_report_share(_counted(_inputs(spark, tables_dir)), late_after_days)


def reporting_completeness(spark: SparkSession, tables_dir: str, max_delay: int = 400) -> DataFrame:
    """Share of current-year cases published within each number of days."""
    return feed_stats.reporting_completeness(_counted(_inputs(spark, tables_dir)), max_delay)


# Outbreaks --------------------------------------------------------------------

def outbreak_episodes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every outbreak per county: when it began and ended, its size, and whether it goes on."""
    inp = _inputs(spark, tables_dir)
    return outbreaks.outbreak_episodes(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases, as_of)


def outlying_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single reports so far above their location's usual count that they distort totals."""
    return outbreaks.outlying_reports(conform_report_feed(spark, tables_dir))


def county_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County weeks of the current epi year with more cases than past seasons lead one to expect."""
    inp = _inputs(spark, tables_dir)
    return alarms.county_alarms(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases)


def unusual_county_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, the span of weeks in which it stood out most from the national course."""
    inp = _inputs(spark, tables_dir)
    return alarms.unusual_county_spans(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases)


def reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new cases each case leads to, per jurisdiction and week."""
    return outbreaks.reproduction_numbers(multi_year_panel(spark, tables_dir))


# Comparisons and reconciliation -------------------------------------------------

def _case_columns(year: int | None) -> tuple[str, str]:
    """Names of the prior-year and current-year columns of a comparison."""
    current = year or CURRENT_YEAR_END.year
    return f"{current - 1} Cases", f"{current} Cases"


def period_comparison(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Per baseline jurisdiction: prior-year and current-year cases, trend glyph and percent change."""
    inp = _inputs(spark, tables_dir)
    return comparison.period_comparison(weekly_panel(spark, tables_dir, year=year), inp.baseline, inp.aliases,
                                        *_case_columns(year))


def year_over_year_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each epi year against the one before, per jurisdiction."""
    return comparison.year_over_year(epi_year_totals(spark, tables_dir))


def total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel, report-curve and comparison totals of the current year, and whether they agree."""
    p = weekly_panel(spark, tables_dir)
    return checks.total_reconciliation(p, panel.report_curve(p), period_comparison(spark, tables_dir))


# Vintages, nowcasts and forecasts ---------------------------------------------

def panel_vintages(spark: SparkSession, tables_dir: str, first=FIRST_VINTAGE, last=LAST_VINTAGE) -> DataFrame:
    """The panel as published at each weekly cut-off."""
    inp = _inputs(spark, tables_dir)
    return vintages.panel_vintages(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases,
                                   first, last)


def vintage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel cells that changed from one weekly vintage to the next."""
    return vintages.vintage_changes(panel_vintages(spark, tables_dir), FIRST_VINTAGE)


def week_stabilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per panel cell, the first vintage from which its count no longer changes."""
    return vintages.week_stabilization(weekly_panel(spark, tables_dir), panel_vintages(spark, tables_dir),
                                       LAST_VINTAGE)


def nowcast_recent_weeks(spark: SparkSession, tables_dir: str, vintage=DEFAULT_NOWCAST_VINTAGE,
                         weeks: int = 8) -> DataFrame:
    """Estimated eventual national cases of the latest weeks at a cut-off."""
    inp = _inputs(spark, tables_dir)
    return forecasting.nowcast(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases,
                               as_date(vintage), weeks)


def weekly_case_forecast(spark: SparkSession, tables_dir: str, vintage=DEFAULT_NOWCAST_VINTAGE,
                         horizon: int = 4) -> DataFrame:
    """National weekly cases forecast past the cut-off, with prediction intervals."""
    inp = _inputs(spark, tables_dir)
    return forecasting.forecast(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases,
                                as_date(vintage), horizon)


# Approximate statistics -------------------------------------------------------

def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting locations per jurisdiction and week."""
    return feed_stats.distinct_per_group(_counted(_inputs(spark, tables_dir)), ["state", WEEK],
                                         ["location_id"], "locations")


def approx_weekly_distinct_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting counties per week over the whole feed."""
    conformed = conform_report_feed(spark, tables_dir).where(
        F.col("state").isNotNull() & F.col("county").isNotNull() & F.col(WEEK).isNotNull())
    return feed_stats.distinct_per_group(conformed, [WEEK], ["state", "county"], "counties")


def approx_report_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and upper quantiles of reporting delay per jurisdiction."""
    return feed_stats.delay_quantiles(_counted(_inputs(spark, tables_dir)))


def approx_top_locations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Locations with the largest share of cleaned cases."""
    return feed_stats.top_locations(conform_report_feed(spark, tables_dir), k)


# History ----------------------------------------------------------------------

def history_sum_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose total disagrees with the sum of its parts."""
    return history.history_sum_mismatch(_inputs(spark, tables_dir).history)


def conformed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with jurisdiction names matched to the dimension."""
    inp = _inputs(spark, tables_dir)
    return history.conformed_history(inp.history, inp.dimension)


def history_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows not spelt as the jurisdiction's title, with a suggestion."""
    inp = _inputs(spark, tables_dir)
    return history.history_key_mismatch(inp.history, inp.dimension)


def history_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history's latest year against the prior-year baseline."""
    inp = _inputs(spark, tables_dir)
    return history.history_vs_baseline(inp.history, inp.dimension, inp.baseline, inp.aliases)


def long_run_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cases per jurisdiction up to the current year, and since when each was the highest."""
    inp = _inputs(spark, tables_dir)
    return history.long_run_series(inp.history, inp.dimension, inp.aliases, weekly_panel(spark, tables_dir))


# Summary documents --------------------------------------------------------------

def parsed_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary documents with status, entries and resolved metrics."""
    return metrics.parse_summary_documents(_inputs(spark, tables_dir).summary_docs)


def summary_doc_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every landed summary document and how many metrics it gave."""
    return metrics.summary_doc_status(parsed_summaries(spark, tables_dir))


def document_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level entries of every usable summary document, in document order."""
    return metrics.document_entries(parsed_summaries(spark, tables_dir))


def integer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer total-case and total-death entries."""
    return metrics.integer_metrics(document_entries(spark, tables_dir))


def percent_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares parsed from percentage text entries."""
    return metrics.percent_metrics(document_entries(spark, tables_dir))


def hospitalized_numerators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitalised counts from '(N of M)' text."""
    return metrics.hospitalized_numerators(document_entries(spark, tables_dir))


def summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable summary document and metric."""
    return metrics.summary_metrics(parsed_summaries(spark, tables_dir))


def summary_metrics_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row of metrics per usable summary document."""
    return metrics.summary_metrics_wide(parsed_summaries(spark, tables_dir))


def latest_summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of each publisher feed's latest document that gave any."""
    return metrics.latest_summary_metrics(parsed_summaries(spark, tables_dir))


def summary_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily value of each metric per publisher feed."""
    return metrics.summary_metric_history(parsed_summaries(spark, tables_dir))


def summary_vs_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published national total against the feed's current-year total."""
    latest = latest_summary_metrics(spark, tables_dir)
    return comparison.summary_vs_feed(latest, weekly_panel(spark, tables_dir))


# Curve documents ------------------------------------------------------------------

def parsed_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curve documents with status, shape, records, bound fields and in-period rows."""
    return curves.parse_curve_documents(_inputs(spark, tables_dir).curve_docs)


def curve_doc_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every landed curve document and its in-period row count."""
    return curves.curve_doc_status(parsed_curves(spark, tables_dir))


def curve_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of every curve document of known shape."""
    return curves.curve_records(parsed_curves(spark, tables_dir))


def curve_field_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week and count fields each curve document uses."""
    return curves.curve_field_binding(parsed_curves(spark, tables_dir))


def onset_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed in-period weekly onset counts of every usable curve document."""
    return curves.onset_curve(parsed_curves(spark, tables_dir))


def misaligned_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onset rows whose week start is not a Sunday."""
    return checks.misaligned_weeks(onset_curve(spark, tables_dir))


def latest_onset_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One onset curve per publisher feed, the latest snapshot winning each week."""
    return curves.latest_onset_curve(curves.document_weeks(parsed_curves(spark, tables_dir)))


def onset_week_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often successive snapshots revised each onset week."""
    return curves.onset_week_revisions(curves.document_weeks(parsed_curves(spark, tables_dir)))


def dense_onset_curve(spark: SparkSession, tables_dir: str, source: str = "national") -> DataFrame:
    """The latest national onset curve on the full grid of weeks."""
    return curves.dense_onset_curve(latest_onset_curve(spark, tables_dir), cal.grid_weeks(spark), source)


def curve_week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable snapshot, the expected weeks it does not report."""
    return curves.curve_week_gaps(parsed_curves(spark, tables_dir))


def onset_vs_report_curve(spark: SparkSession, tables_dir: str, source: str = "national") -> DataFrame:
    """National curves by report week and by onset week, side by side."""
    return comparison.onset_vs_report(report_curve(spark, tables_dir), latest_onset_curve(spark, tables_dir),
                                      source)



# Incremental and scheduled runs --------------------------------------------------

# Publication cut-offs of the successive incremental runs; the last run takes everything newer.
REFRESH_CUTOFFS = (
    _dt.datetime(2025, 4, 1, tzinfo=_dt.timezone.utc),
    _dt.datetime(2025, 10, 1, tzinfo=_dt.timezone.utc),
    _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc),
)


def incremental_panel_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                              cutoffs=REFRESH_CUTOFFS) -> DataFrame:
    """Keep a stored panel current by adding only rows published since the last committed run.

    Runs once per cut-off and once more for everything newer, then returns the
    stored panel, which equals the panel computed from the whole feed.
    """
    inp = _inputs(spark, tables_dir)
    store = PanelStore(spark, store_root or run_folder(spark, "incremental_panel"))
    for cutoff in cutoffs:
        refresh_panel(store, inp.feed, inp.dimension, inp.aliases, cutoff=cutoff)
    refresh_panel(store, inp.feed, inp.dimension, inp.aliases)
    return store.panel(inp.dimension, inp.aliases)


def daily_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  curve_store: str | None = None, year: int | None = None, as_of=DEFAULT_AS_OF,
                  inputs: Inputs | None = None) -> DataFrame:
    """Rebuild and overwrite every published output from the current feed and documents.

    Writes the panel, the period comparison (sparse JSON), the summary metrics
    (long and wide), the onset curve and the report curve as CSV under
    ``out_dir``, and the quarantined feed rows as a Parquet table. The onset
    curve of every document also gets a CSV file of its own in
    ``onset_curves``. The merged
    onset curve is upserted by source and week into the committed table at
    ``curve_store`` (kept between runs; by default inside ``out_dir``). The
    panel is checked for repeated keys before anything is written. What
    several outputs derive from is persisted: the panel and both parsed
    document archives. Onset rows on days other than Sunday are logged as
    warnings and kept. Returns product, path and row count of every output,
    read back from what was written.

    ``year`` moves the run to another epi year. ``inputs`` replaces the tables
    of ``tables_dir``, for example by ``FileInputs`` for delivered files.
    """
    out_dir = out_dir or run_folder(spark, "daily_refresh")
    curve_store = curve_store or f"{out_dir}/latest_onset_curve"
    inp = inputs or _inputs(spark, tables_dir)
    start, end = cal.epi_year_bounds(year)
    p = panel.weekly_panel(inp.feed, inp.dimension, inp.aliases, start, end, as_of).persist()
    parsed = metrics.parse_summary_documents(inp.summary_docs).persist()
    parsed_curves = curves.parse_curve_documents(inp.curve_docs, start=start, end=end).persist()
    try:
        checks.require_unique(p)
        onset = curves.onset_curve(parsed_curves)
        checks.warn_misaligned(onset)
        outputs = {
            "panel": (p, ["state", WEEK], "csv"),
            "comparison": (comparison.period_comparison(p, inp.baseline, inp.aliases, *_case_columns(year)), ["State"],
                           "json"),
            "report_curve": (panel.report_curve(p), [WEEK], "csv"),
            "summary_metrics": (metrics.summary_metrics(parsed), None, "csv"),
            "summary_metrics_wide": (metrics.summary_metrics_wide(parsed), None, "csv"),
            "onset_curve": (onset, [WEEK, "doc_id"], "csv"),
            "quarantine": (cleaning.feed_quarantine(inp.feed, inp.dimension, start, end, as_of), None, "parquet"),
        }
        for name, (df, order, fmt) in outputs.items():
            path = f"{out_dir}/{name}"
            if fmt == "json":
                sinks.write_sparse_json(df, path, order_by=order)
            elif fmt == "parquet":
                df.write.mode("overwrite").parquet(path)
            else:
                sinks.write_table_csv(df, path, order_by=order)
        sinks.write_text_files(curves.onset_curve_texts(parsed_curves), f"{out_dir}/onset_curves", "doc_id", "csv")
        store = CommittedTable(spark, curve_store)
        latest = curves.latest_onset_curve(curves.document_weeks(parsed_curves))
        store.commit(curves.merge_latest_curve(store.read(latest.schema), latest))
    finally:
        for df in (p, parsed, parsed_curves):
            df.unpersist()
    readers = {"json": lambda path: spark.read.json(path), "parquet": lambda path: spark.read.parquet(path),
               "csv": lambda path: spark.read.option("header", True).csv(path)}
    counts = [readers[fmt](f"{out_dir}/{n}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("product"), F.lit(f"{out_dir}/{n}").alias("path"), "rows")
              for n, (_, _, fmt) in outputs.items()]
    files = spark.read.option("header", True).csv(f"{out_dir}/onset_curves", schema=f"{WEEK} date, cases bigint, doc_id string")
    counts.append(files.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("onset_curves").alias("product"), F.lit(f"{out_dir}/onset_curves").alias("path"), "rows"))
    counts.append(store.read().agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit("latest_onset_curve").alias("product"), F.lit(curve_store).alias("path"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def daily_run_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay every past daily run on what it could see, and return one row per run.

    Writes each run's panel, comparison, report curve, summary metrics and
    onset curve as CSV under ``out_dir``, one folder per run date.
    """
    out_dir = out_dir or run_folder(spark, "daily_run_archive")
    inp = _inputs(spark, tables_dir)

    def published(df: DataFrame, name: str, *order: str) -> DataFrame:
        (df.repartition("run_date").sortWithinPartitions("run_date", *order).write.mode("overwrite").option("header", True)
         .partitionBy("run_date").csv(f"{out_dir}/{name}"))
        schema = df.select(*[c for c in df.columns if c != "run_date"], "run_date").schema
        return spark.read.schema(schema).option("header", True).csv(f"{out_dir}/{name}")

    panels = published(archive.archived_panels(cleaning.conform_report_feed(inp.feed), inp.dimension, inp.aliases),
                       "panel", "state", WEEK)
    compared = published(archive.archived_comparisons(panels, inp.baseline, inp.aliases), "comparison", "State")
    published(panels.groupBy("run_date", WEEK).agg(F.sum("cases").alias("cases")), "report_curve", WEEK)

    summary_runs = archive.latest_documents(inp.summary_docs)
    values = metrics.summary_metrics(metrics.parse_summary_documents(inp.summary_docs)).select("doc_id", "metric", "value")
    told = published(summary_runs.join(values, "doc_id"), "summary_metrics", "metric")
    total = told.where("metric = 'total_cases'").select("run_date", F.col("value").cast("bigint").alias("total_cases"))
    curve_runs = archive.latest_documents(inp.curve_docs)
    onset = published(curve_runs.join(curves.onset_curve(curves.parse_curve_documents(inp.curve_docs)), "doc_id"), "onset_curve", WEEK)
    onsets = onset.groupBy("run_date").agg(F.sum("cases").alias("onset_cases"))
    return archive.run_summaries(panels, compared, summary_runs.join(total, "run_date", "left"),
                                 curve_runs.join(onsets, "run_date", "left"))


# Landed document folders ------------------------------------------------------

def landed_summary_metrics(spark: SparkSession, folder: str, source: str = "landed",
                           pattern: str = "*.json") -> DataFrame:
    """Summary metrics straight from a folder of landed JSON files, keyed by file path.

    A missing folder gives no rows, and files that are not JSON objects give
    no metrics; neither stops the run.
    """
    return metrics.summary_metrics(metrics.parse_summary_documents(landed_documents(spark, folder, source, pattern)))


def landed_onset_curve(spark: SparkSession, folder: str, source: str = "landed",
                       pattern: str = "*.json") -> DataFrame:
    """Onset curve rows straight from a folder of landed curve files, keyed by file path."""
    return curves.onset_curve(curves.parse_curve_documents(landed_documents(spark, folder, source, pattern)))
