"""Jobs without an exact SQL statement: approximate counts and the analysis run."""

from __future__ import annotations

from candela import queries
from helpers import data_dir


def test_analysis_run_holds_every_report(spark):
    out = queries.analysis_reports(spark, data_dir("sf0.001"))
    assert out.columns == ["report", "ticker", "other", "Date", "metric", "value", "text"]
    reports = {r.report for r in out.select("report").distinct().collect()}
    assert {"latest_snapshot", "rebase_100", "indicator_panel", "return_correlation"} <= reports
    snapshot_rows = out.where("report = 'latest_snapshot' AND metric = 'Close'").count()
    assert snapshot_rows == queries.latest_snapshot(spark, data_dir("sf0.001")).count()
