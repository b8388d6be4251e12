"""The scheduled run on files as publishers deliver them. All of their contents are made up for these tests."""

from __future__ import annotations

import csv
import json
import logging

import pytest
from epipanel.plans import jobs
from epipanel.plans.inputs import FileInputs

FEED = """location_id,location_name,location_type,date,value,update_ts
1,"Lubbock, Texas",county,2024-01-03,4,2024-01-05 00:00:00
1,"Lubbock, Texas",county,2024-01-09,3,2024-01-12 00:00:00
2,"Lea, New Mexico",county,2024-12-28,2,2025-01-03 00:00:00
2,"Lea, New Mexico",county,2024-12-29,9,2025-01-03 00:00:00
3,"Nowhere, Atlantis",county,2024-02-01,5,2024-02-03 00:00:00
"""


@pytest.fixture
def delivered(spark, tmp_path):
    """Inputs of a small delivery for epi year 2024."""
    spark.createDataFrame([("TEXAS", "TX"), ("NEW MEXICO", "NM")], "state string, code string").write.parquet(
        str(tmp_path / "jurisdictions.parquet"))
    spark.createDataFrame([], "alias string, canonical string").write.parquet(
        str(tmp_path / "jurisdiction_aliases.parquet"))
    (tmp_path / "feed.csv").write_text(FEED)
    (tmp_path / "baseline.tsv").write_text("Texas\t10\nNew Mexico\t0\n")
    for name, document in (("summary", {"total_cases": 9, "age_0_4": "5 (42%)"}),
                           ("curve", [{"week": "2024-01-07", "cases": 3}, {"week": "2024-01-15", "cases": 1},
                                      {"week": "2025-01-05", "cases": 8}])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "day.json").write_text(json.dumps(document))
    return FileInputs(spark, str(tmp_path), *[str(tmp_path / n) for n in ("feed.csv", "baseline.tsv", "summary", "curve")])


def read_csv(folder):
    rows = []
    for part in sorted(folder.glob("*.csv")):
        with part.open() as lines:
            rows += csv.DictReader(lines)
    return rows


def test_daily_refresh_from_files_of_another_year(spark, delivered, tmp_path, caplog):
    out = tmp_path / "out"
    with caplog.at_level(logging.WARNING):
        counts = {r["product"]: r["rows"] for r in
                  jobs.daily_refresh(spark, delivered.tables_dir, str(out), year=2024, inputs=delivered).collect()}
    assert "day.json has 1 week starts" in caplog.text  # 2024-01-15 is a Monday
    panel = read_csv(out / "panel")
    assert len(panel) == counts["panel"] == 2 * 52
    assert {(r["state"], r["mmwr_week_start"], r["cases"]) for r in panel if r["cases"] != "0"} == {
        ("TEXAS", "2023-12-31", "4"), ("TEXAS", "2024-01-07", "3"), ("NEW MEXICO", "2024-12-22", "2")}
    comparison = [json.loads(line) for part in sorted((out / "comparison").glob("*.json"))
                  for line in part.read_text().splitlines()]
    assert [(r["State"], r["2023 Cases"], r["2024 Cases"]) for r in comparison] == [("New Mexico", 0, 2), ("Texas", 10, 7)]
    assert {(r["metric"], float(r["value"])) for r in read_csv(out / "summary_metrics")} == {
        ("total_cases", 9.0), ("age_0_4", 0.42)}
    assert [(r["mmwr_week_start"], r["cases"]) for r in read_csv(out / "onset_curve")] == [
        ("2024-01-07", "3"), ("2024-01-15", "1")]
    assert sum(int(r["cases"]) for r in read_csv(out / "report_curve")) == 9
    assert counts["quarantine"] == 2
