"""Known answers for the reports: stale values, boundaries, sparse overlaps, coverage."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from candela.operators import audits, indicators, reports
from candela.sources import wide

BARS = "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint, ticker string"


def bars(spark, ticker, closes, start=dt.datetime(2024, 1, 1), dates=None):
    dates = dates or [start + dt.timedelta(days=i) for i in range(len(closes))]
    return spark.createDataFrame([(d, c, c, c, c, 100, ticker) for d, c in zip(dates, closes)], BARS)


def test_stale_rsi_in_summary(spark):
    closes = [10.0, 9.0] + [float(x) for x in range(10, 24)]
    enriched = indicators.add_indicators(bars(spark, "A", closes))
    rows = enriched.orderBy("Date").collect()
    assert rows[-1].rsi_14 is None and rows[-2].rsi_14 == 92.86
    summary = reports.ticker_summary(enriched).collect()[0]
    assert summary.rsi_14 == 92.86 and summary.Close == 23.0
    snap = reports.latest_snapshot(enriched).collect()[0]
    assert snap.rsi_14 == 92.86 and snap.rsi_overbought is False and snap.Date == rows[-1].Date


def test_trailing_window_lower_bound_is_exclusive(spark):
    dates = [dt.datetime(2024, 7, 4), dt.datetime(2024, 7, 5), dt.datetime(2024, 12, 31)]
    kept = reports.trailing_window(bars(spark, "A", [1.0, 2.0, 3.0], dates=dates)).collect()
    assert sorted(r.Date for r in kept) == dates[1:]


def test_correlation_sparse_overlap(spark):
    enriched = spark.createDataFrame(
        [(dt.datetime(2024, 1, d + 1), t, None if r is None else float(r)) for t, rs in {"A": [1, 2, 3, 9], "B": [2, 4, 6, None], "C": [5, 5, 5, 5]}.items() for d, r in enumerate(rs)],
        "Date timestamp_ntz, ticker string, daily_return double",
    )
    corr = {(r.ticker_a, r.ticker_b): r.correlation for r in reports.return_correlation(enriched).collect()}
    assert len(corr) == 9
    assert math.isclose(corr[("A", "B")], 1.0) and math.isclose(corr[("B", "A")], 1.0)
    assert corr[("A", "A")] == 1.0 and corr[("C", "C")] is None
    assert all(corr[(x, "C")] is None and corr[("C", x)] is None for x in "ABC")


def test_correlation_symmetric_with_disjoint_pair(spark):
    enriched = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), "A", 1.0), (dt.datetime(2024, 1, 2), "A", 2.0), (dt.datetime(2024, 2, 1), "B", 1.0), (dt.datetime(2024, 2, 2), "B", 3.0)],
        "Date timestamp_ntz, ticker string, daily_return double",
    )
    corr = {(r.ticker_a, r.ticker_b): r.correlation for r in reports.return_correlation(enriched).collect()}
    assert corr[("A", "B")] is None and corr[("B", "A")] is None and corr[("A", "A")] == 1.0


def test_labels_drop_literal_suffix_only(spark):
    df = spark.createDataFrame([("ABCD3.SA",), ("XSAY",), ("0700",), ("A.SA.SA",)], "ticker string")
    labels = {r.ticker: r.label for r in reports.ticker_labels(df).collect()}
    assert labels == {"ABCD3.SA": "ABCD3", "XSAY": "XSAY", "0700": "0700", "A.SA.SA": "A"}


def test_rebase_from_earliest_date(spark):
    df = bars(spark, "PETR4.SA", [20.0, 10.0, 30.0])
    out = reports.rebase_100(df).orderBy("Date").collect()
    assert [r.rebased for r in out] == [100.0, 50.0, 150.0] and out[0].label == "PETR4"


def test_active_signals_and_report(spark):
    snap = spark.createDataFrame(
        [("B", True, False, True, False), ("A", True, False, False, False), ("C", False, False, False, False)],
        "ticker string, golden_cross boolean, death_cross boolean, rsi_oversold boolean, rsi_overbought boolean",
    )
    active = sorted((r.signal, r.ticker) for r in reports.active_signals(snap).collect())
    assert active == [("golden_cross", "A"), ("golden_cross", "B"), ("rsi_oversold", "B")]
    report = {r.signal: r.tickers for r in reports.latest_signals_report(reports.active_signals(snap)).collect()}
    assert report == {"golden_cross": "A, B", "rsi_oversold": "B"}


def test_ingest_coverage_statuses(spark):
    feed = spark.createDataFrame(
        [("A", "1", 1.0), ("B", None, None), ("A", None, None)],
        "ticker string, Open string, Close double",
    ).selectExpr("ticker", "Open", "Close as High", "Close as Low", "Close", "cast(NULL as string) as Volume")
    universe = spark.createDataFrame([("A", "w"), ("B", "w"), ("C", "w"), ("C", "w"), ("D", "other")], "ticker string, watchlist string")
    cov = {r.ticker: (r.rows, r.status) for r in audits.ingest_coverage(feed, universe, "w").collect()}
    assert cov == {"A": (1, "ok"), "B": (0, "empty"), "C": (0, "missing")}
    with pytest.raises(ValueError):
        audits.ingest_coverage(feed, universe, "other")


def test_wide_to_long_and_fetch(spark):
    nan = float("nan")
    schema = "Date timestamp_ntz, abc_sa struct<Open:double,High:double,Low:double,Close:double,Volume:double>, zz struct<Open:double,High:double,Low:double,Close:double,Volume:double>"
    wide_df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1), (1.0, 2.0, nan, 1.5, 10.0), None),
            (dt.datetime(2024, 1, 2), (nan, nan, nan, nan, nan), (1.0, 1.0, 1.0, 1.0, 1.0)),
        ],
        schema,
    )
    long = wide.wide_to_long(wide_df)
    assert long.count() == 4
    universe = spark.createDataFrame([("ABC.SA", "core"), ("ABC.SA", "core"), ("MISSING", "core")], "ticker string, watchlist string")
    out, coverage = wide.fetch_wide_download(wide_df, universe, "core")
    rows = out.collect()
    assert [(r.ticker, r.Low, r.Close) for r in rows] == [("ABC.SA", None, 1.5)]
    assert {r.ticker: (r.rows, r.status) for r in coverage.collect()} == {"ABC.SA": (1, "ok"), "MISSING": (0, "missing")}


def test_panel_of_unknown_ticker_is_not_found(spark):
    from candela import queries
    from helpers import data_dir

    with pytest.raises(FileNotFoundError):
        queries.indicator_panel(spark, data_dir("sf0.001"), "NOPE.SA")
    panel = queries.indicator_panel(spark, data_dir("sf0.001"))
    assert panel.columns == ["Date", "Close", "sma_20", "sma_50", "bb_upper", "bb_lower", "rsi_14", "zone"]
    zones = {r.zone for r in panel.collect()}
    assert zones <= {None, "overbought", "oversold"}


def test_returns_matrix_is_the_pivot_of_the_cells(spark):
    rows = [
        (dt.datetime(2024, 1, 1), "AAA.SA", 1.0),
        (dt.datetime(2024, 1, 1), "BBB.SA", 2.0),
        (dt.datetime(2024, 1, 2), "AAA.SA", 3.0),
        (dt.datetime(2024, 1, 3), "AAA.SA", None),
    ]
    enriched = spark.createDataFrame(rows, "Date timestamp_ntz, ticker string, daily_return double")
    cells = {(r.Date.day, r.label): r.daily_return for r in reports.returns_pivot(enriched).collect()}
    assert cells == {(1, "AAA"): 1.0, (1, "BBB"): 2.0, (2, "AAA"): 3.0}
    wide_rows = {r.Date.day: (r.AAA, r.BBB) for r in reports.returns_matrix(enriched, ["AAA", "BBB"]).collect()}
    assert wide_rows == {1: (1.0, 2.0), 2: (3.0, None)}


def test_correlation_between_blocks_equals_each_pair(spark, monkeypatch):
    monkeypatch.setattr(reports, "CORRELATED_TOGETHER", 4)
    chance = np.random.default_rng(4)
    returns = chance.standard_normal((13, 40)).round(4) + 0.3
    returns[chance.random(returns.shape) < 0.4] = np.nan
    returns[3] = np.where(np.isnan(returns[3]), np.nan, 0.7)  # never changes
    returns[5, :30], returns[5, 30:] = 0.1, np.nan  # changes on no date but one
    returns[5, 7] = 2.5
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=day), f"T{n}", float(x)) for n, own in enumerate(returns) for day, x in enumerate(own) if not np.isnan(x)]
    found = reports.return_correlation(spark.createDataFrame(rows, "Date timestamp_ntz, ticker string, daily_return double")).collect()
    assert len(found) == 13 * 13
    for row in found:
        a, b = returns[int(row.ticker_a[1:])], returns[int(row.ticker_b[1:])]
        both = ~np.isnan(a) & ~np.isnan(b)
        if both.sum() < 2 or np.ptp(a[both]) == 0 or np.ptp(b[both]) == 0:
            assert row.correlation is None
        else:
            assert math.isclose(row.correlation, np.corrcoef(a[both], b[both])[0, 1], rel_tol=1e-9, abs_tol=1e-12)
