"""Known answers for the indicator rules on small series built here."""

from __future__ import annotations

import datetime as dt

import pytest

from candela.operators import indicators

BARS = "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint, ticker string"


def series(spark, closes, volumes=None, ticker="A", start=dt.datetime(2024, 1, 1)):
    volumes = volumes or [100] * len(closes)
    rows = [
        (start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), v, ticker)
        for i, (c, v) in enumerate(zip(closes, volumes))
    ]
    return spark.createDataFrame(rows, BARS)


def enriched(spark, closes, volumes=None):
    out = indicators.add_indicators(series(spark, closes, volumes)).orderBy("Date").collect()
    return [r.asDict() for r in out]


def test_worked_example(spark):
    rows = enriched(spark, [10, 12, 9, 31, 29], [100, 101, 0, 300, 200])
    assert [r["sma_20"] for r in rows] == [10.0, 11.0, 10.3333, 15.5, 18.2]
    assert [r["rsi_14"] for r in rows] == [None, None, 40.0, 88.89, 82.76]
    assert [r["bb_upper"] for r in rows] == [None, 13.8284, 13.3884, 36.3167, 39.8979]
    assert [r["bb_lower"] for r in rows] == [None, 8.1716, 7.2783, -5.3167, -3.4979]
    assert [r["bb_pct"] for r in rows] == [None, 0.6768, 0.2818, 0.8723, 0.7489]
    assert [r["daily_return"] for r in rows] == [None, 20.0, -25.0, 244.4444, -6.4516]
    assert [r["cumulative_return"] for r in rows] == [None, 20.0, -10.0, 210.0, 190.0]
    # 100.5 rounds half to even.
    assert [r["volume_sma_20"] for r in rows] == [100, 100, 67, 125, 140]
    assert [r["volume_ratio"] for r in rows] == [1.0, 1.01, 0.0, 2.4, 1.429]
    assert [r["rsi_overbought"] for r in rows] == [False, False, False, True, True]
    assert not any(r["rsi_oversold"] or r["golden_cross"] or r["death_cross"] for r in rows)


def test_only_rises_has_no_rsi(spark):
    rows = enriched(spark, [1, 2, 3])
    assert [r["rsi_14"] for r in rows] == [None, None, None]
    assert not any(r["rsi_overbought"] or r["rsi_oversold"] for r in rows)


def test_only_falls_is_oversold(spark):
    rows = enriched(spark, [3, 2, 1])
    assert [r["rsi_14"] for r in rows] == [None, 0.0, 0.0]
    assert [r["rsi_oversold"] for r in rows] == [False, True, True]


def test_flat_series(spark):
    rows = enriched(spark, [5, 5, 5])
    assert [r["bb_upper"] for r in rows] == [None, 5.0, 5.0]
    assert [r["bb_lower"] for r in rows] == [None, 5.0, 5.0]
    assert [r["bb_pct"] for r in rows] == [None, None, None]
    assert [r["rsi_14"] for r in rows] == [None, None, None]


def test_zero_volume(spark):
    rows = enriched(spark, [5, 6], [0, 0])
    assert [r["volume_sma_20"] for r in rows] == [0, 0]
    assert [r["volume_ratio"] for r in rows] == [None, None]


def test_compounding_uses_rounded_returns(spark):
    rows = enriched(spark, [3, 4, 3000])
    assert [r["cumulative_return"] for r in rows] == [None, 33.3333, 99899.975]


def test_warm_up_cross(spark):
    rows = enriched(spark, list(range(1, 22)))
    assert rows[20]["sma_20"] == 11.5 and rows[20]["sma_50"] == 11.0
    assert [i for i, r in enumerate(rows) if r["golden_cross"]] == [20]
    assert not any(r["death_cross"] for r in rows)


def test_zero_close_gives_null_return_and_stays_at_minus_100(spark):
    rows = enriched(spark, [4, 0, 0, 2])
    assert [r["daily_return"] for r in rows] == [None, -100.0, None, None]
    assert [r["cumulative_return"] for r in rows] == [None, -100.0, None, None]


def test_no_negative_zero(spark):
    rows = enriched(spark, [100.0, 99.999999])
    assert str(rows[1]["daily_return"]) == "0.0"


def test_tickers_do_not_affect_each_other(spark):
    a = series(spark, [10, 11, 12, 9], ticker="A")
    b = series(spark, [50, 40, 70, 20], ticker="B")
    both = indicators.add_indicators(a.unionByName(b)).where("ticker = 'A'").orderBy("Date").collect()
    alone = indicators.add_indicators(a).orderBy("Date").collect()
    assert both == alone


def test_input_columns_unchanged_and_order(spark):
    df = series(spark, [1, 2, 3])
    out = indicators.add_indicators(df)
    assert out.columns[:7] == df.columns
    assert out.columns[7:] == [
        "sma_20", "sma_50", "rsi_14", "bb_upper", "bb_mid", "bb_lower", "bb_pct", "daily_return",
        "cumulative_return", "volume_sma_20", "volume_ratio", "golden_cross", "death_cross",
        "rsi_oversold", "rsi_overbought",
    ]
    assert out.count() == 3


@pytest.mark.parametrize("fn", ["sma", "rsi", "bollinger_bands", "daily_return", "volume_sma"])
def test_single_indicators_agree_with_add_indicators(spark, fn):
    df = series(spark, [10, 12, 9, 31, 29, 28, 35], [100, 101, 0, 300, 200, 7, 9])
    one = getattr(indicators, fn)(df)
    full = indicators.add_indicators(df)
    extra = [c for c in one.columns if c not in df.columns]
    assert one.select("Date", *extra).orderBy("Date").collect() == full.select("Date", *extra).orderBy("Date").collect()
