"""County alarms, unusual spans, recovered reports and the run archive against plain Python over the same cleaned rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from epipanel.plans import jobs
from epipanel.plans.inputs import Inputs
from epipanel.sources.store import CommittedTable
from epipanel.streaming import silence

from .conftest import tables

FIRST, START, END = _dt.date(2023, 1, 1), _dt.date(2024, 12, 29), _dt.date(2025, 12, 21)
WEEK = _dt.timedelta(days=7)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    """Tables folder, cleaned feed rows, jurisdictions and alias rules."""
    folder = tables(request.param)
    inp = Inputs(spark, folder)
    return (folder, jobs.conform_report_feed(spark, folder).collect(), {r.state for r in inp.dimension.collect()},
            {r.alias: r.canonical for r in inp.aliases.collect()})


def county_series(feed, without_outliers: bool, spark):
    """Cases per (state, county) and week, aliases merged."""
    folder, rows, known, aliases = feed
    outlying = Counter(tuple(r)[:6] for r in jobs.outlying_reports(spark, folder).collect()) if without_outliers else {}
    series = defaultdict(Counter)
    for r in rows:
        if r.state in known and r.mmwr_week_start and not outlying.get((r.location_id, r.county, r.state, r.report_date, r.cases, r.update_ts)):
            series[aliases.get(r.state, r.state), r.county][r.mmwr_week_start] += r.cases
    return series


def test_county_alarms(spark, feed):
    every, usual = county_series(feed, False, spark), county_series(feed, True, spark)
    x = np.array([[1, t, math.sin(2 * math.pi * t / 52.18), math.cos(2 * math.pi * t / 52.18)] for t in range(200)])
    want = {}
    for county, weeks in every.items():
        y = np.array([usual[county][FIRST + t * WEEK] for t in range(104)], float)
        fit = np.linalg.lstsq(x[:104], y, rcond=None)[0]
        spread = math.sqrt(((y - x[:104] @ fit)**2).sum() / 100)
        for week, cases in weeks.items():
            if START <= week <= END and cases >= 3:
                expected = float(x[(week - FIRST).days // 7] @ fit)
                if cases > expected + 1.96 * spread + 0.001:
                    want[(*county, week)] = cases, expected, expected + 1.96 * spread
    got = {(r.state, r.county, r.mmwr_week_start): (r.cases, r.expected, r.upper) for r in jobs.county_alarms(spark, feed[0]).collect()}
    assert got.keys() == want.keys() and want
    assert all(np.allclose(got[k], want[k], atol=1e-5) for k in want)


def test_counties_are_spread_over_tasks(spark):
    spans = jobs.unusual_county_spans(spark, tables("sf0.01"))
    assert spans.rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism


def test_unusual_county_spans(spark, feed):
    series = county_series(feed, True, spark)
    series = {c: {w: n for w, n in weeks.items() if FIRST <= w <= _dt.date(2026, 3, 29)} for c, weeks in series.items()}
    nation = Counter()
    for weeks in series.values():
        nation.update(weeks)
    total, before = sum(nation.values()), [0]
    for t in range(170):
        before.append(before[-1] + nation[FIRST + t * WEEK])
    want = {}
    for county, weeks in series.items():
        days = sorted(w for w, n in weeks.items() if n)
        best = None
        for i, a in enumerate(days):
            c = 0
            for b in days[i:]:
                c += weeks[b]
                e = sum(weeks.values()) * (before[(b - FIRST).days // 7 + 1] - before[(a - FIRST).days // 7]) / total
                if c > e:
                    score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if total > c else 0)
                    if best is None or (-score, b - a, a) < (-best[4] + 1e-9, best[1] - best[0], best[0]) and score > best[4] - 1e-9:
                        best = a, b, c, e, score
        if best:
            want[county] = best
    got = {(r.state, r.county): tuple(r)[2:] for r in jobs.unusual_county_spans(spark, feed[0]).collect()}
    assert got.keys() == want.keys() and want
    for county, (a, b, c, e, score) in want.items():
        assert got[county][:3] == (a, b, c) and np.allclose(got[county][3:], (e, score)), county


def test_recovered_panel(spark, feed):
    folder, rows, known, aliases = feed
    votes = defaultdict(Counter)
    for r in rows:
        if r.state in known:
            votes[r.location_id][r.state] += 1
    usual = {loc: min(c, key=lambda s: (-c[s], s)) for loc, c in votes.items()}
    back = defaultdict(lambda: [0, 0])
    for r in rows:
        state = usual.get(r.location_id) if r.state is None else r.state.strip() if r.state.strip() in known else None
        if r.state not in known and state and r.mmwr_week_start and START <= r.mmwr_week_start <= END:
            cell = back[aliases.get(state, state), r.mmwr_week_start]
            cell[0] += 1
            cell[1] += r.cases
    panel = {(r.state, r.mmwr_week_start): r.cases for r in jobs.weekly_panel(spark, folder).collect()}
    got = {(r.state, r.mmwr_week_start): tuple(r)[2:] for r in jobs.recovered_panel(spark, folder).collect()}
    assert back and got == {k: (n, *back[k], n + back[k][1]) for k, n in panel.items()}


def test_daily_run_archive(spark, feed, tmp_path):
    folder, rows, known, aliases = feed
    runs = {r.run_date: r for r in jobs.daily_run_archive(spark, folder, str(tmp_path)).collect()}
    assert len(runs) == 458 and all(runs[d].feed_cases <= runs[d + _dt.timedelta(1)].feed_cases for d in runs if d < max(runs))
    base = Counter()
    inp = Inputs(spark, folder)
    rules = {a.title(): c.title() for a, c in aliases.items()}
    for r in inp.baseline.collect():
        base[rules.get(r.state, r.state)] += r.base_cases
    documents = [r for r in inp.summary_docs.collect() if r.source == "national"]
    onset_documents = [r for r in inp.curve_docs.collect() if r.source == "national"]
    totals = {r.doc_id: int(r.value) for r in jobs.summary_metrics(spark, folder).collect() if r.metric == "total_cases"}
    onsets = Counter()
    for r in jobs.onset_curve(spark, folder).collect():
        onsets[r.doc_id] += r.cases
    for day in (_dt.date(2024, 12, 29), _dt.date(2025, 1, 13), _dt.date(2025, 6, 4), _dt.date(2026, 3, 31)):
        moment = _dt.datetime.combine(day, _dt.time(15))
        cases = Counter()
        for r in rows:
            if r.state in known and r.mmwr_week_start and START <= r.mmwr_week_start <= min(day, END) and r.update_ts < moment:
                cases[aliases.get(r.state, r.state).title()] += r.cases
        run = runs[day]
        compared = Counter((cases[s] > n) - (cases[s] < n) for s, n in base.items())
        assert (run.feed_cases, run.rising, run.falling, run.level) == (sum(cases.values()), compared[1], compared[-1], compared[0])
        for docs, name, values, value in ((documents, run.summary_doc_id, totals, run.total_cases),
                                          (onset_documents, run.curve_doc_id, dict(onsets), run.onset_cases)):
            last = max(((d.fetched_at, d.doc_id) for d in docs if d.fetched_at < moment), default=(None, None))[1]
            assert (name, value) == (last, values.get(last))
    day = spark.read.option("header", True).csv(f"{tmp_path}/panel/run_date=2025-06-04")
    assert day.columns == ["state", "mmwr_week_start", "cases"] and day.count() == 51 * 23


def test_silences_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    # Made-up signs of life in days after the first; location 3 falls silent for good.
    seen = {1: [0, 14, 29, 29], 2: [5, 40, 41, 70], 3: [1, 2]}
    rows = [(loc, _dt.datetime(2025, 1, 1) + _dt.timedelta(days=d)) for loc, days in seen.items() for d in days]
    feed = spark.createDataFrame(rows, "location_id long, update_ts timestamp")
    want = {(1, 14, 29), (1, 29, None), (2, 5, 40), (2, 41, 70), (3, 2, None)}
    for cut in (0, 20, 35):
        store = CommittedTable(spark, str(tmp_path / str(cut)))
        late = feed.where(f"update_ts < timestamp'2025-01-01' + interval {cut} days")
        for part in (feed.subtract(late), late):
            store.commit(silence.merge_sightings(store.read(spark.createDataFrame([], silence.SEEN).schema), part))
        got = silence.silences(store.read()).collect()
        day = {None: None} | {_dt.datetime(2025, 1, 1) + _dt.timedelta(days=d): d for d in range(90)}
        assert {(r.location_id, day[r.silent_since], day[r.resumed_at]) for r in got} == want
        assert all(r.alert_at - r.silent_since == _dt.timedelta(days=14) for r in got)


def test_a_location_that_keeps_publishing_is_stored_as_one_run(spark):
    # Made-up signs of life: daily for 200 days, one row in the middle arriving last.
    days = spark.range(200).selectExpr("7L as location_id", "timestamp'2025-01-01' + make_interval(0, 0, 0, cast(id as int)) as update_ts", "id")
    stored = spark.createDataFrame([], silence.SEEN)
    for part in ("id < 80", "id > 100", "id between 80 and 100"):
        stored = silence.merge_sightings(stored, days.where(part))
    assert [tuple(r) for r in stored.collect()] == [(7, _dt.datetime(2025, 1, 1), _dt.datetime(2025, 7, 19))]
