"""Repaired prices, risk and market breadth against plain Python, on the landed tables and on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict
from itertools import groupby

import pytest

from candela.operators import indicators, price_history
from candela.schema import CLEAN_BARS
from candela import queries
from helpers import data_dir

INDEX = "^XBR50"


def jump(new, old):
    return new != 0 if old == 0 else abs(new / old - 1) > 0.5


def repaired(closes):
    """The closes after repair, the factors and the spikes, run by run in order."""
    runs = [[close, len(list(same)), False] for close, same in groupby(closes)]
    for n in range(1, len(runs) - 1):
        old, own, new = (runs[k][0] for k in (n - 1, n, n + 1))
        runs[n][2] = not runs[n - 1][2] and jump(own, old) and jump(new, own) and old != 0 and abs(new / old - 1) <= 0.5
    fixed, spikes = [], []
    for n, (close, length, spike) in enumerate(runs):
        fixed += [runs[n - 1][0] if spike else close] * length
        spikes += [spike] * length
    last_run = len(fixed) - len(list(next(groupby(reversed(fixed)))[1])) if fixed else 0
    factors, factor = [1.0] * len(fixed), 1.0
    for n in range(len(fixed) - 1, 0, -1):
        new, old = fixed[n], fixed[n - 1]
        if n < last_run and new > 0 and old > 0 and jump(new, old):
            factor *= math.floor(new / old + 0.5) if new > old else 1 / math.floor(old / new + 0.5)
        factors[n - 1] = factor
    return fixed, factors, spikes


def made_up_bars(spark):
    """Random walks with spikes, splits, zero and repeated closes; some days have a second bar."""
    chance = random.Random(5)
    rows = []
    for ticker in [INDEX, *"ABCDEFGHIJKLMNOP"]:
        close, at = 64.0, dt.datetime(2026, 1, 1)
        for _ in range(chance.choice([1, 2, 3, 60, 60])):
            close *= chance.choice([1, 1, 1.1, 0.9, 4, 0.25, 2, 0.5])
            shown = chance.choice([close] * 9 + [0.0])
            rows.append((at, shown, shown + 1, shown - 1, shown, 5, ticker))
            at += dt.timedelta(hours=chance.choice([24, 24, 24, 3, 72]))
    rows.append((None, 1.0, 1.0, 1.0, 9.0, 5, "A"))
    return spark.createDataFrame(rows, CLEAN_BARS)


@pytest.fixture(scope="module", params=["made up", "landed"])
def bars(spark, request):
    found = made_up_bars(spark) if request.param == "made up" else queries.clean_bars(spark, data_dir("sf0.001"))
    return found.checkpoint()


def by_ticker(rows):
    found = defaultdict(list)
    for row in sorted((r for r in rows if r.Date), key=lambda r: (r.ticker, r.Date)):
        found[row.ticker].append(row)
    return found


def first_bars(rows):
    return [next(same) for _, same in groupby(rows, key=lambda r: r.Date.date())]


def test_repair_equals_a_walk_through_the_runs(bars):
    before, after = by_ticker(bars.collect()), by_ticker(price_history.repair_price_history(bars).collect())
    assert before.keys() == after.keys()
    for ticker, old in before.items():
        closes, factors, spikes = repaired([r.Close for r in old])
        new = after[ticker]
        assert [r.is_spike for r in new] == spikes and [r.Volume for r in new] == [r.Volume for r in old]
        assert [r.split_factor for r in new] == pytest.approx(factors)
        assert [r.Close for r in new] == pytest.approx([c * f for c, f in zip(closes, factors, strict=True)])
        assert [r.High for r in new] == pytest.approx([r.High * f for r, f in zip(old, factors, strict=True)])


def test_risk_equals_plain_python(bars):
    fixed = price_history.repair_price_history(bars).checkpoint()
    days = {t: [(r.Date.date(), r.Close) for r in first_bars(rows)] for t, rows in by_ticker(fixed.collect()).items()}
    returns = {t: {b[0]: b[1] / a[1] - 1 for a, b in zip(own, own[1:]) if a[1]} for t, own in days.items()}
    found = {r.ticker: r for r in price_history.risk_report(fixed, INDEX).collect()}
    assert found.keys() == days.keys()
    for ticker, own in days.items():
        row, peak, worst = found[ticker], -math.inf, (0.0, None, None)
        for day, close in own:
            peak = max(peak, close)
            if peak > 0 and close / peak - 1 < worst[0]:
                worst = (close / peak - 1, day, peak)
        depth, trough, top = worst
        dates = (None, None, None)
        if trough:
            dates = (max(d for d, c in own if d < trough and c == top), trough, min((d for d, c in own if d > trough and c >= top), default=None))
        assert row.max_drawdown == pytest.approx(depth) and (row.peak_date, row.trough_date, row.recovery_date) == dates
        values = list(returns[ticker].values())
        assert row.volatility == (pytest.approx(statistics.stdev(values)) if len(values) > 1 else None)
        both = [(v, returns[INDEX][d]) for d, v in returns[ticker].items() if d in returns.get(INDEX, {})]
        spread = statistics.variance(y for _, y in both) if len(both) > 1 else 0
        assert row.beta == (pytest.approx(statistics.covariance(*zip(*both)) / spread, abs=1e-9) if spread else None)


def test_breadth_equals_counts_in_plain_python(spark, bars):
    fixed = price_history.repair_price_history(bars).checkpoint()
    counted = [r for t, rows in by_ticker(fixed.collect()).items() if t != INDEX for r in first_bars(rows) if r.Date.weekday() < 5]
    enriched = indicators.add_indicators(spark.createDataFrame([tuple(r)[:7] for r in counted], CLEAN_BARS)).collect()
    days, level = defaultdict(list), 100.0
    for row in enriched:
        days[row.Date.date()].append(row)
    found = price_history.market_breadth(fixed, (INDEX,)).orderBy("day").collect()
    assert [r.day for r in found] == sorted(days)
    for row in found:
        own = days[row.day]
        moves = [r.daily_return for r in own if r.daily_return is not None]
        level *= 1 + (statistics.fmean(moves) if moves else 0) / 100
        assert tuple(row)[1:8] == (
            len(own), sum(m > 0 for m in moves), sum(m < 0 for m in moves), sum(m == 0 for m in moves),
            sum(r.sma_20 > r.sma_50 for r in own), sum(r.rsi_oversold for r in own), sum(r.rsi_overbought for r in own),
        )
        assert row.index_level == pytest.approx(level)
