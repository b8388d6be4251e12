"""Document products against plain-Python statements of the same rules."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from epipanel.operators import metrics
from epipanel.plans import jobs

from . import docrules
from .conftest import tables

SCALES = ["sf0.01", "odd"]


def _docs(scale, name):
    return pd.read_parquet(f"{tables(scale)}/{name}.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_summary_status_and_metrics(spark, scale):
    docs = _docs(scale, "summary_docs")
    want_status, want_metrics, want_entries = {}, Counter(), Counter()
    for r in docs.itertuples():
        status, doc = docrules.summary_status(r.http_status, r.payload)
        m = docrules.metrics(doc) if doc is not None else {}
        want_status[r.doc_id] = (status, len(m))
        for name, (value, ordinal) in m.items():
            want_metrics[(r.doc_id, name, round(value, 9), ordinal)] += 1
        for e in docrules.entries(doc) if doc is not None else []:
            want_entries[(r.doc_id, e[0], e[1], e[2], e[3])] += 1
    got_status = {r.doc_id: (r.status, r.metric_count)
                  for r in jobs.summary_doc_status(spark, tables(scale)).collect()}
    assert got_status == want_status
    got_metrics = Counter((r.doc_id, r.metric, round(r.value, 9), r.ordinal)
                          for r in jobs.summary_metrics(spark, tables(scale)).collect())
    assert got_metrics == want_metrics
    got_entries = Counter((r.doc_id, r.pos, r.raw_key, r.key, r.kind)
                          for r in jobs.document_entries(spark, tables(scale)).collect())
    assert got_entries == want_entries


@pytest.mark.parametrize("scale", SCALES)
def test_curve_status_binding_and_rows(spark, scale):
    docs = _docs(scale, "curve_docs").drop_duplicates("doc_id")
    want_status, want_binding, want_rows = {}, {}, Counter()
    for r in docs.itertuples():
        status, shape, records, df, cf, rows = docrules.curve(r.http_status, r.payload)
        want_status[r.doc_id] = (status, len(rows))
        if status in ("ok", "no_fields") and records:
            want_binding[r.doc_id] = (df, cf)
        for w, c in rows:
            want_rows[(r.doc_id, w, c)] += 1
    got_status = {r.doc_id: (r.status, r.rows) for r in jobs.curve_doc_status(spark, tables(scale)).collect()}
    assert got_status == want_status
    got_binding = {r.doc_id: (r.date_field, r.count_field)
                   for r in jobs.curve_field_binding(spark, tables(scale)).collect()}
    assert got_binding == want_binding
    got_rows = Counter((r.doc_id, r.mmwr_week_start, r.cases) for r in jobs.onset_curve(spark, tables(scale)).collect())
    assert got_rows == want_rows


# Payloads made up for these tests, each with something that parsers like to get wrong.
ODD_SUMMARIES = {
    "trailing": ('{"total_cases": 5} xyz', "invalid", []),
    "joined": ('{"total_cases": 5}{"total_cases": 6}', "invalid", []),
    "single_quotes": ("{'total_cases': 5}", "invalid", []),
    "nested_repeat": ('{"total_cases": 5, "more": {"x": 1, "x": 2}}', "ok",
                      [("total_cases", "number", "5"), ("more", "object", '{"x":1,"x":2}')]),
    "repeat": ('{"a": 1, "b": null, "a": "2"}', "ok", [("a", "string", "2"), ("b", "null", "null")]),
    "texts": ('{"n": 3.0, "o": {"b": 1, "a": 2}, "s": "[1]", "q": "say \\"{\\"", "t": true, "w": "~", "l": []}', "ok",
              [("n", "number", "3.0"), ("o", "object", '{"b":1,"a":2}'), ("s", "string", "[1]"),
               ("q", "string", 'say "{"'), ("t", "boolean", "true"), ("w", "string", "~"), ("l", "array", "[]")]),
    "array": ("[1]", "not_object", []),
}
ODD_CURVES = {
    "string_array": ('{"data": "[{\\"week\\": \\"2025-01-05\\", \\"cases\\": 3}]"}', "unknown_shape", []),
    "string_record": ('["{\\"week\\": \\"2025-01-05\\", \\"cases\\": 3}"]', "no_fields", []),
    "string_column": ('{"week": ["2025-01-05"], "cases": "[3]"}', "unknown_shape", []),
    "repeated_key": ('[{"week": "2025-01-05", "cases": 1, "cases": 9}]', "ok", [9]),
    "wrapped": ('{"data": "none", "rows": [{"week": "2025-01-05", "cases": "4"}, 7]}', "ok", [4]),
    "large": ('[{"week": "2025-01-05", "cases": 9007199254740993}]', "ok", [9007199254740993]),
    "trailing": ('[{"week": "2025-01-05", "cases": 1}] []', "invalid", []),
}


def _landed(spark, payloads):
    return spark.createDataFrame([(name, "national", 200, p[0]) for name, p in payloads.items()],
                                 "doc_id string, source string, http_status int, payload string").withColumn(
        "fetched_at", F.lit("2025-02-01").cast("timestamp"))


def test_odd_summary_payloads(spark):
    parsed = metrics.parse_summary_documents(_landed(spark, ODD_SUMMARIES)).collect()
    assert {r.doc_id: (r.status, [(e.raw_key, e.kind, e.value_text) for e in r.entries]) for r in parsed} == {
        name: want[1:] for name, want in ODD_SUMMARIES.items()}
