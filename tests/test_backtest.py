"""Forward returns and exact medians against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from candela.operators.backtest import exact_medians, signal_backtest

ENRICHED = "ticker string, Date timestamp_ntz, Close double, golden_cross boolean, death_cross boolean, rsi_oversold boolean, rsi_overbought boolean"


def test_medians_equal_sorted_values(spark):
    chance = random.Random(6)
    groups = {
        ("a", 1): [chance.gauss(0, 1) for _ in range(5000)],
        ("a", 2): [chance.gauss(0, 1) * 10 ** chance.randint(-300, 300) for _ in range(2000)],
        ("b", 1): [0.25] * 999 + [float(x) for x in range(3)],
        ("b", 2): [-1e308, 1e308],
        ("c", 1): [7.5],
        ("c", 2): [1.0, 1.0 + 2**-52, 2.0],
    }
    rows = [(*key, value) for key, own in groups.items() for value in own]
    found = exact_medians(spark.createDataFrame(rows, "signal string, horizon int, value double"), ["signal", "horizon"])
    assert {(r.signal, r.horizon): r.median for r in found.collect()} == {key: statistics.median(own) for key, own in groups.items()}


def test_returns_look_ahead_by_rows_within_a_ticker(spark):
    closes = {"A": [10.0, 11.0, 0.0, 12.0, 9.0], "B": [5.0, 6.0]}
    rows = [(t, dt.datetime(2026, 6, 1 + 3 * n), c, n == 0, False, c == 0, False) for t, own in closes.items() for n, c in enumerate(own)]
    rows.append(("A", None, 99.0, True, True, True, True))
    found = {(r.signal, r.horizon): tuple(r)[2:] for r in signal_backtest(spark.createDataFrame(rows, ENRICHED), (1, 3)).collect()}
    assert len(found) == 10
    one = [(11 / 10 - 1) * 100, -100.0, (9 / 12 - 1) * 100, (6 / 5 - 1) * 100]
    assert found["any_bar", 1][0] == 4 and abs(found["any_bar", 1][2] - statistics.median(one)) < 1e-9 and found["any_bar", 1][3] == 0.5
    assert found["golden_cross", 3][0] == 1 and abs(found["golden_cross", 3][1] - 20) < 1e-9
    assert found["rsi_oversold", 1] == (0, None, None, None)
