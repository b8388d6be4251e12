"""Products over a few made-up rows and documents, with results worked out by hand."""

from __future__ import annotations

import datetime as _dt
import logging
import math

import pytest

from epipanel.operators import metrics
from epipanel.plans import jobs

D = _dt.date.fromisoformat
TS = _dt.datetime.fromisoformat

FEED = [  # location, name, type, date, value, published
    (1, "Adams, TEXAS", "county", "2025-01-07", "3", "2025-01-08T10:00:00"),
    (1, "Adams, TEXAS", "county", "2025-01-08", "2", "2025-01-20T10:00:00"),
    (2, "Brown, TEXAS", "county", "2025-01-08", "4", "2025-01-07T10:00:00"),
    (3, "Clark, OHIO", "county", "2025-12-21", "1", "2026-03-01T10:00:00"),
    (3, "Clark, OHIO", "county", "2023-05-01", "7", "2023-05-02T10:00:00"),
    (4, "NOWHERE", "state", "2025-01-08", "9", "2025-01-09T10:00:00"),
]
SUMMARIES = [
    ("a", "2025-03-01T08:00:00", "national", 200,
     '{"Total_Cases ": "242", "total_deaths": 1e1, "age": "12.5% (3 of 24)", "cases_hospitalized": "12% (29 of 242)", "x": [1, 2.50]}'),
    ("b", "2025-03-01T09:00:00", "national", 200, '{"other": "40%", "total_cases": 250, "big": 12345678901234567890, "e": -1.50E+2}'),
    ("c", "2025-03-02T09:00:00", "national", 200, '{"note": "n/a"}'),
    ("d", "2025-03-03T09:00:00", "local", 200, '{"total_cases": "5", "other": "7 %"}'),
    ("e", "2025-03-04T09:00:00", "national", 503, None),
]
CURVES = [
    ("k1", "2025-01-21T08:00:00", "national", 200, '[{"Week Start": "2025-01-12", "cases": 4}, {"Week Start": "2025-01-06", "cases": "x"}]'),
    ("k2", "2025-01-28T08:00:00", "national", 200, '{"data": [{"week": "2025-01-12", "value": "6", "note": "n"}]}'),
    ("k3", "2025-01-28T08:00:00", "local", 200, '{"week": ["2024-12-29"], "count": [1]}'),
    ("k4/2025", "2025-01-29T08:00:00", "local", 404, None),
]
TABLES = {
    "case_reports": ("location_id long, location_name string, location_type string, date string, value string, update_ts timestamp", FEED),
    "jurisdictions": ("state string, code string", [("TEXAS", "TX"), ("OHIO", "OH"), ("TEXAS CITY", "TX")]),
    "jurisdiction_aliases": ("alias string, canonical string", [("TEXAS CITY", "TEXAS"), ("Texas City", "Texas")]),
    "baseline_counts": ("state string, base_cases long", [("Texas", 5), ("Texas City", 2), ("Ohio", 3)]),
    "annual_history": ("state string, year int, indigenous long, imported long, cases long, code string",
                       [("Texas", 2024, 6, 1, 7, "TX"), ("ohio ", 2024, 1, None, 1, "OH"), ("Ohoi", 2023, 1, 1, 2, None)]),
    "summary_docs": ("doc_id string, fetched_at timestamp, source string, http_status int, payload string", SUMMARIES),
    "curve_docs": ("doc_id string, fetched_at timestamp, source string, http_status int, payload string", CURVES),
}


@pytest.fixture(scope="module")
def product(spark, tmp_path_factory):
    """Runs a job over the made-up tables and returns its rows as a set of tuples."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        typed = [tuple(TS(v) if isinstance(v, str) and len(v) == 19 and v[10] == "T" else v for v in row) for row in rows]
        spark.createDataFrame(typed, schema).write.parquet(f"{folder}/{name}.parquet")

    def rows(job, *columns: str) -> set[tuple]:
        found = job(spark, folder)
        listed = [tuple(r) for r in (found.select(*columns) if columns else found).collect()]
        assert len(listed) == len(set(map(str, listed)))
        return set(listed)

    rows.folder = folder
    return rows


def test_entries_keep_numbers_as_written(product):
    values = {(doc, key): (kind, text) for doc, key, kind, text in product(jobs.document_entries, "doc_id", "key", "kind", "value_text")}
    assert values["a", "total_deaths"] == ("number", "1e1") and values["b", "e"] == ("number", "-1.50E+2")
    assert values["b", "big"] == ("number", "12345678901234567890") and values["b", "total_cases"] == ("number", "250")
    assert values["a", "total_cases"] == ("string", "242") and values["a", "x"][0] == "array" and len(values) == 12


def test_metrics_by_rule(product):
    assert product(jobs.integer_metrics) == {("a", 1, "total_cases", 242), ("a", 2, "total_deaths", 10), ("b", 2, "total_cases", 250),
                                             ("d", 1, "total_cases", 5)}
    assert product(jobs.percent_metrics) == {("a", 3, "age", 0.05), ("a", 4, "cases_hospitalized", 0.12), ("b", 1, "other", 0.4)}
    assert product(jobs.hospitalized_numerators) == {("a", 4, 29)}


def test_metrics_over_time(product):
    assert product(jobs.latest_summary_metrics, "source", "doc_id", "metric", "value") == {
        ("national", "b", "other", 0.4), ("national", "b", "total_cases", 250.0), ("local", "d", "total_cases", 5.0)}
    history = product(jobs.summary_metric_history, "source", "metric", "value", "doc_id")
    assert ("national", "total_cases", 250.0, "b") in history and ("national", "age", 0.05, "a") in history and len(history) == 7
    assert product(jobs.summary_vs_report_totals) == {(250, "b", 10, -240)}


def test_wide_metrics_have_their_columns_in_order_of_first_write(spark, product):
    wide = jobs.summary_metrics_wide(spark, product.folder)
    assert wide.columns == ["doc_id", "source", "fetched_at", "total_cases", "total_deaths", "age", "hospitalized_cases",
                            "hospitalized_pct", "other"]
    assert {r.doc_id: tuple(r)[3:] for r in wide.collect()} == {
        "a": (242, 10.0, 0.05, 29, 0.12, None), "b": (250, None, None, None, None, 0.4), "c": (None,) * 6, "d": (5, *(None,) * 5)}
    with pytest.raises(ValueError):
        metrics.metric_column_order(jobs.parsed_summaries(spark, product.folder), most=3)


def test_onset_products(product):
    records = {(doc, shape, pos, tuple(sorted(record.items()))) for doc, shape, pos, record in
               [(r[0], r[1], r[2], dict(r[3])) for r in product_rows(product, jobs.curve_records)]}
    assert ("k3", "columns", 1, (("count", "1"), ("week", "2024-12-29"))) in records and len(records) == 4
    assert product(jobs.misaligned_weeks) == {("k1", D("2025-01-06"), 0, 1)}
    dense = {week: (cases, present) for week, cases, present in product(jobs.dense_onset_curve)}
    assert len(dense) == 52 and dense[D("2025-01-12")] == (6, True) and dense[D("2025-01-05")] == (0, False)
    gaps = product(jobs.curve_week_gaps, "doc_id", "mmwr_week_start")
    assert gaps == {("k1", D("2024-12-29")), ("k1", D("2025-01-05")), ("k2", D("2024-12-29")), ("k2", D("2025-01-05")),
                    ("k2", D("2025-01-19")), ("k3", D("2025-01-05")), ("k3", D("2025-01-12")), ("k3", D("2025-01-19"))}
    both = {week: rest for week, *rest in product(jobs.onset_vs_report_curve)}
    assert both[D("2025-01-12")] == [0, 6, -6] and both[D("2025-01-05")] == [9, None, None] and len(both) == 53


def product_rows(product, job) -> list:
    """Rows with maps in them, which no set can hold."""
    from pyspark.sql import SparkSession
    return job(SparkSession.active(), product.folder).collect()


def test_feed_statistics(product):
    delays = {day: rest for day, *rest in product(jobs.reporting_completeness)}
    assert len(delays) == 401 and delays[0] == [1, 4, 0.4] and delays[1] == [2, 7, 0.7] and delays[12] == [3, 9, 0.9]
    assert delays[69] == [3, 9, 0.9] and delays[70] == delays[400] == [4, 10, 1.0]
    assert product(jobs.approx_distinct_locations) == {("TEXAS", D("2025-01-05"), 2), ("OHIO", D("2025-12-21"), 1)}
    assert product(jobs.approx_weekly_distinct_counties) == {(D("2025-01-05"), 2), (D("2025-12-21"), 1), (D("2023-04-30"), 1)}
    growth = {state: rest for state, *rest in product(jobs.weekly_growth_rate)}
    slope = 3.5 * math.log(2) / 42  # one case in the last of eight weeks
    assert growth["TEXAS"] == [0, 0.0, None] and growth["OHIO"] == pytest.approx([1, slope, math.log(2) / slope])


def test_history_products(product):
    assert product(jobs.history_key_mismatch) == {("ohio ", 2024, "OHIO"), ("Ohoi", 2023, None)}
    assert product(jobs.history_vs_baseline) == {("TEXAS", 7, 7, True), ("OHIO", 1, 3, False)}
