"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from epipanel.functions import clean_count, epi_week, epi_year, parse_report_date, title_case, week_start
from epipanel.functions.parsing import is_json
from epipanel.operators.comparison import change_indicator, percent_change
from epipanel.operators.cleaning import conform_report_feed, location_parts
from epipanel.operators.panel import counted_rows
from epipanel.sources.tables import FEED_SCHEMA

D = _dt.date


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_epi_weeks(spark):
    days = [D(2024, 12, 29), D(2025, 1, 4), D(2025, 1, 5), D(2026, 1, 3), D(2025, 12, 28)]
    assert _one(spark, week_start, days, "date") == [D(2024, 12, 29), D(2024, 12, 29), D(2025, 1, 5),
                                                     D(2025, 12, 28), D(2025, 12, 28)]
    assert _one(spark, lambda c: epi_year(week_start(c)), days, "date") == [2025, 2025, 2025, 2025, 2025]
    assert _one(spark, lambda c: epi_week(week_start(c)), days, "date") == [1, 1, 2, 53, 53]


def test_clean_counts(spark):
    raw = ["2.9", "-3", " 4", "3.0", "1e1", "pending", "", "N/A", "NaN", "inf", "1,200", None, "+7", ".5", "1e400"]
    assert _one(spark, clean_count, raw) == [2, 0, 4, 3, 10, 0, 0, 0, 0, 0, 0, 0, 7, 0, 0]
    assert _one(spark, lambda c: clean_count(c, floor=None), ["-3.7", "x"]) == [-3, 0]


def test_report_dates(spark):
    raw = ["2025-01-05", "01/05/2025", "2025-01-05T00:00:00", "2025-02-30", "20250105", "2025-1-5",
           "05.01.2025", "unknown", "", None, "1925-06-01"]
    assert _one(spark, parse_report_date, raw) == [D(2025, 1, 5), D(2025, 1, 5), D(2025, 1, 5), None, None, None,
                                                   None, None, None, None, D(1925, 6, 1)]


def test_title_case(spark):
    raw = ["VALE OF ASHBY", "SAINT-AUBERON", "ØSTERVALE", "PORT VESSEL CITY", "o'hara  bay"]
    assert _one(spark, title_case, raw) == ["Vale Of Ashby", "Saint-Auberon", "Østervale", "Port Vessel City",
                                            "O'Hara  Bay"]


def test_location_split(spark):
    raw = ["Kelham, Saltmarsh", " Kelham,  Saltmarsh", "a, b, c", "Bare", None, "straße, øst"]
    df = spark.createDataFrame([(v,) for v in raw], "location_name string")
    parts, county, state = location_parts()
    got = [tuple(r) for r in df.select(parts, county, state).collect()]
    assert got == [(2, "KELHAM", "SALTMARSH"), (2, " KELHAM", " SALTMARSH"), (3, "A", None), (1, "BARE", None),
                   (None, None, None), (2, "STRASSE", "ØST")]


def test_states_are_found_without_compiling_a_pattern(spark):
    df = spark.createDataFrame([("a, b",), ("a, , b",), ("a, ",), (", ",), ("",)], "location_name string")
    states = df.select(location_parts()[2].alias("state"))
    assert "split(" not in states._jdf.queryExecution().optimizedPlan().toString()
    assert [r.state for r in states.collect()] == ["B", None, "", "", None]


def test_a_filter_on_weeks_parses_each_date_once(spark):
    feed = spark.createDataFrame([(1, "a, B", "b", "2025-01-08", "2", None)], FEED_SCHEMA)
    states = spark.createDataFrame([("B", "BB")], "state string, code string")
    aliases = spark.createDataFrame([], "alias string, canonical string")
    rows = counted_rows(conform_report_feed(feed), states, aliases, D(2024, 12, 29), D(2025, 12, 21))
    plan = rows.select("mmwr_week_start")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MM/dd/yyyy") <= 2  # in the filter and in the result
    assert [r.mmwr_week_start for r in rows.collect()] == [D(2025, 1, 5)]


def test_percent_change_and_glyphs(spark):
    pairs = [(128, 3), (0, 1), (0, 0), (1, 1), (4, 2), (3, 5), (None, 2)]
    df = spark.createDataFrame(pairs, "b long, c long")
    got = [tuple(r) for r in df.select(percent_change("b", "c"), change_indicator("b", "c")).collect()]
    assert got == [(-97.6562, "▼"), (None, "▲"), (None, "➝"), (0.0, "➝"), (-50.0, "▼"), (66.6667, "▲"),
                   (None, None)]


def test_only_one_whole_json_value_is_json(spark):
    # Made-up payloads.
    texts = {'{"a": 5}': True, "[1, 2]": True, '{"a": 5} xyz': False, '{"a": 1}, {"b": 2}': False, "{'a': 5}": False,
             '{"a": ': False, "": False}
    rows = spark.createDataFrame(list(texts.items()), "text string, expected boolean")
    assert not rows.where(is_json(F.col("text")) != F.col("expected")).collect()
