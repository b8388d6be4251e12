"""Laws, brute-force checks and plan checks for products that SQL does not state."""

from __future__ import annotations

import datetime as _dt
import json
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from epipanel.operators import entities, forecasting, graphs
from epipanel.plans import jobs

from . import docrules
from .conftest import tables

SF = "sf0.01"


def test_panel_laws(spark):
    panel = jobs.weekly_panel(spark, tables(SF))
    rows = panel.collect()
    assert len(rows) == 51 * 52
    assert all(r.cases >= 0 for r in rows)
    curve = {r.mmwr_week_start: r.cases for r in jobs.report_curve(spark, tables(SF)).collect()}
    assert len(curve) == 52 and sum(curve.values()) == sum(r.cases for r in rows)
    recon = jobs.total_reconciliation(spark, tables(SF)).first()
    assert recon.consistent


def test_panel_ignores_row_order_and_partitioning(spark):
    from epipanel.operators import panel as ops
    from epipanel.plans.inputs import Inputs
    inp = Inputs(spark, tables(SF))
    shuffled = inp.feed.repartition(13).orderBy(F.rand(7))
    a = Counter(tuple(r) for r in ops.weekly_panel(inp.feed, inp.dimension, inp.aliases).collect())
    b = Counter(tuple(r) for r in ops.weekly_panel(shuffled, inp.dimension, inp.aliases).collect())
    assert a == b


def test_alias_chains_and_cycles(spark):
    # Made-up alias rules: a two-hop chain, a plain rule and a cycle.
    rules = spark.createDataFrame([("A", "B"), ("B", "C"), ("X", "Y"), ("P", "Q"), ("Q", "P")], "alias string, canonical string")
    got = {r.alias: (r.resolved, r.hops) for r in entities.alias_resolution(rules).collect()}
    assert got == {"A": ("C", 2), "B": ("C", 1), "X": ("Y", 1), "P": (None, None), "Q": (None, None)}


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for loc, place in pairs:
        a, b = find(("l", loc)), find(("p", place))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for loc, _ in pairs:
        groups[find(("l", loc))].add(loc)
    return {loc: min(g) for g in groups.values() for loc in g}


def test_connected_components_against_union_find(spark):
    # A made-up chain 1-2-3-...-40 through shared places, plus a separate pair.
    pairs = [(i, f"p{i}") for i in range(1, 41)] + [(i + 1, f"p{i}") for i in range(1, 40)] + [(100, "z"), (101, "z")]
    df = spark.createDataFrame(pairs, "location_id long, place string")
    got = {r.location_id: r.group_id for r in graphs.connected_labels(df).collect()}
    assert got == _components(pairs)
    real = jobs.location_identity_groups(spark, tables(SF)).collect()
    places = entities.location_places(jobs.conform_report_feed(spark, tables(SF))).collect()
    want = _components([(r.location_id, r.place) for r in places])
    assert {r.location_id: r.group_id for r in real} == want
    sizes = Counter(want.values())
    assert all(r.group_size == sizes[r.group_id] for r in real)


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_match_against_brute_force(spark):
    names = [r.state for r in spark.read.parquet(f"{tables(SF)}/jurisdictions.parquet").collect()]
    for r in jobs.fuzzy_jurisdiction_match(spark, tables(SF)).collect():
        d = {n: _levenshtein(r.state_text.strip(), n) for n in names}
        best = min(d.values())
        assert r.distance == best
        at_best = [n for n, v in d.items() if v == best]
        assert r.matched == (at_best[0] if best <= 2 and len(at_best) == 1 else None)


def test_nowcast_acceptance(spark):
    now = jobs.nowcast_recent_weeks(spark, tables(SF)).collect()
    final = {r.mmwr_week_start: r.cases for r in jobs.report_curve(spark, tables(SF)).collect()}
    assert len(now) == 8
    assert all(r.nowcast >= r.published for r in now)
    err_now = sum(abs(r.nowcast - final[r.mmwr_week_start]) for r in now)
    err_pub = sum(abs(r.published - final[r.mmwr_week_start]) for r in now)
    assert err_now <= err_pub


def test_very_late_rows_reach_the_nowcast_model(spark):
    known = spark.createDataFrame([("A", "AA")], "state string, code string")
    # A made-up row published 100 weeks after its week.
    row = (_dt.date(2023, 1, 1), _dt.datetime(2024, 12, 1), "A", 3)
    rows = spark.createDataFrame([row], "mmwr_week_start date, update_ts timestamp, state string, cases long")
    assert [r.lag > 60 for r in forecasting.published_rows(rows, known, _dt.date(2025, 1, 5)).collect()] == [True]


def test_forecast_covers_most_past_weeks_with_useful_intervals(spark):
    final = {r.mmwr_week_start: r.cases for r in jobs.report_curve(spark, tables(SF)).collect()}
    rows = [r for cutoff in ("2025-06-29", "2025-08-31", "2025-11-02")
            for r in jobs.weekly_case_forecast(spark, tables(SF), cutoff).collect()]
    assert len(rows) == 12 and all(0 <= r.lower <= r.forecast <= r.upper for r in rows)
    assert sum(r.lower <= final[r.mmwr_week_start] <= r.upper for r in rows) >= 8
    assert sorted(r.upper / (r.lower + 1) for r in rows)[6] < 30


def test_long_chains_and_shared_places_group_fast(spark):
    chain = spark.range(3000).select("id", (F.col("id") + 1).alias("next"))
    star = spark.range(5000, 9000).select("id", F.lit(4999).cast("long").alias("next"))
    groups = graphs.component_labels(chain.unionByName(star), "id", "next").groupBy("component").count().collect()
    assert {tuple(r) for r in groups} == {(0, 3001), (4999, 4001)}


def test_vintage_laws(spark):
    changes = jobs.vintage_changes(spark, tables(SF)).collect()
    assert all(r.delta > 0 for r in changes)
    stable = jobs.week_stabilization(spark, tables(SF)).collect()
    assert len(stable) == 51 * 52
    assert all(r.weeks_to_stable is None or r.weeks_to_stable >= 1 for r in stable)


def test_latest_onset_curve_against_brute_force(spark):
    docs = pd.read_parquet(f"{tables(SF)}/curve_docs.parquet").drop_duplicates("doc_id")
    best = {}
    for r in docs.itertuples():
        status, _, _, _, _, rows = docrules.curve(r.http_status, r.payload)
        last = {}
        for w, c in rows:
            last[w] = c
        for w, c in last.items():
            key = (r.source, w)
            order = (pd.Timestamp(r.fetched_at), r.doc_id)
            if key not in best or order > best[key][0]:
                best[key] = (order, c)
    got = {(r.source, r.mmwr_week_start): r.cases for r in jobs.latest_onset_curve(spark, tables(SF)).collect()}
    assert got == {k: v[1] for k, v in best.items()}
    rev = jobs.onset_week_revisions(spark, tables(SF)).collect()
    assert all(r.revisions <= r.snapshots - 1 for r in rev)
    assert {(r.source, r.mmwr_week_start): r.last_cases for r in rev} == got


def test_approximate_products_meet_their_bounds(spark):
    conformed = jobs.conform_report_feed(spark, tables(SF))
    per_loc = {r.location_id: r.c for r in conformed.groupBy("location_id").agg(F.sum("cases").alias("c")).collect()}
    total = sum(per_loc.values())
    top = {r.location_id: r.cases_estimate for r in jobs.approx_top_locations(spark, tables(SF)).collect()}
    assert len(top) <= 20
    assert all(loc in top for loc, c in per_loc.items() if c >= 0.02 * total)
    assert all(per_loc[loc] >= 0.005 * total for loc in top)
    q = jobs.approx_report_delay_quantiles(spark, tables(SF)).collect()
    assert all(r.p50 <= r.p90 <= r.p99 for r in q)


@pytest.mark.parametrize("name", ["weekly_panel", "summary_metrics", "onset_curve", "panel_vintages",
                                  "period_comparison", "latest_onset_curve"])
def test_no_python_in_plans(spark, name):
    plan = getattr(jobs, name)(spark, tables(SF))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_csv_feed_round_trip(spark, tmp_path):
    from epipanel.sources.tables import read_report_feed
    # Made-up feed rows: quoted location names with commas, an extra column, odd values.
    text = ('location_id,location_name,location_type,date,value,update_ts,extra\n'
            '1,"Kelham, Saltmarsh",county,2025-01-05,3,2025-01-06 10:00:00,x\n'
            '2,"A, B, C",county,01/05/2025, 4 ,2025-01-07 00:00:00,y\n'
            '3,,state,bad,pending,2025-01-08 00:00:00,z\n')
    (tmp_path / "feed.csv").write_text(text)
    rows = read_report_feed(spark, str(tmp_path / "feed.csv"), fmt="csv").orderBy("location_id").collect()
    assert [r.location_name for r in rows] == ["Kelham, Saltmarsh", "A, B, C", None]
    assert [r.value for r in rows] == ["3", " 4 ", "pending"]
    assert rows[0].update_ts == _dt.datetime(2025, 1, 6, 10, 0)


def test_daily_refresh_writes_every_output(spark, tmp_path):
    out = str(tmp_path / "out")
    written = {r.product: r.rows for r in jobs.daily_refresh(spark, tables(SF), out).collect()}
    assert written["panel"] == 51 * 52 and written["report_curve"] == 52 and written["comparison"] == 51
    assert written["quarantine"] == jobs.feed_quarantine(spark, tables(SF)).count()
    assert written["latest_onset_curve"] == jobs.latest_onset_curve(spark, tables(SF)).count()
    again = {r.product: r.rows for r in jobs.daily_refresh(spark, tables(SF), out).collect()}
    assert again == written


def test_landed_document_folders(spark, tmp_path):
    # Made-up landed files: a summary object, a truncated file and a nested curve file.
    (tmp_path / "summary").mkdir()
    (tmp_path / "summary" / "a.json").write_text('{"Total_Cases ": "242", "cases_hospitalized": "12% (29 of 242)"}')
    (tmp_path / "summary" / "b.json").write_text('{"total_cases": 5')
    (tmp_path / "curves" / "2025").mkdir(parents=True)
    (tmp_path / "curves" / "2025" / "c.json").write_text(
        '{"data": [{"Week Start": "2025-01-05", "cases": "3"}, {"Week Start": "2025-01-12", "cases": 4.9}]}')
    got = {(r.doc_id, r.metric): r.value for r in jobs.landed_summary_metrics(spark, str(tmp_path / "summary")).collect()}
    assert got == {("a.json", "total_cases"): 242.0, ("a.json", "hospitalized_cases"): 29.0,
                   ("a.json", "hospitalized_pct"): 0.12}
    rows = sorted((r.doc_id, r.mmwr_week_start, r.cases)
                  for r in jobs.landed_onset_curve(spark, str(tmp_path / "curves")).collect())
    assert rows == [("2025/c.json", _dt.date(2025, 1, 5), 3), ("2025/c.json", _dt.date(2025, 1, 12), 4)]
    assert jobs.landed_summary_metrics(spark, str(tmp_path / "missing")).count() == 0
