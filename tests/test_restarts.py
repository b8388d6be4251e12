"""Stateful jobs survive stops and restarts without losing or double-counting rows."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from epipanel.plans import jobs
from epipanel.plans.inputs import Inputs
from epipanel.streaming.cells import PanelStore, refresh_panel

from .conftest import tables

SF = "sf0.01"
SPLIT = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def _rows(df):
    return Counter(tuple(r) for r in df.select("state", "mmwr_week_start", "cases", "code").collect())


def test_incremental_refresh_does_not_depend_on_the_split(spark, tmp_path):
    inp = Inputs(spark, tables(SF))
    a = PanelStore(spark, str(tmp_path / "a"))
    refresh_panel(a, inp.feed, inp.dimension, inp.aliases, cutoff=SPLIT)
    refresh_panel(a, inp.feed, inp.dimension, inp.aliases)
    # A run with nothing new published changes nothing.
    refresh_panel(a, inp.feed, inp.dimension, inp.aliases)
    b = PanelStore(spark, str(tmp_path / "b"))
    refresh_panel(b, inp.feed, inp.dimension, inp.aliases)
    want = _rows(jobs.weekly_panel(spark, tables(SF)))
    assert _rows(a.panel(inp.dimension, inp.aliases)) == want
    assert _rows(b.panel(inp.dimension, inp.aliases)) == want


def test_refresh_restarted_on_its_store_counts_once(spark, tmp_path):
    root, inp = str(tmp_path / "cells"), Inputs(spark, tables("sf0.001"))
    want = _rows(jobs.weekly_panel(spark, tables("sf0.001")))
    store = PanelStore(spark, root)
    for cutoff in jobs.REFRESH_CUTOFFS[:2]:  # the first run stops after two cut-offs
        refresh_panel(store, inp.feed, inp.dimension, inp.aliases, cutoff=cutoff)
    for _ in range(2):
        assert _rows(jobs.incremental_panel_refresh(spark, tables("sf0.001"), root)) == want
    newest = store.table.latest_commit()
    refresh_panel(store, inp.feed, inp.dimension, inp.aliases, cutoff=SPLIT)
    assert store.table.latest_commit() == newest
