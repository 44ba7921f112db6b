"""Weekly bars, bar rules, missing days and runs with chosen windows."""

from __future__ import annotations

import datetime as dt

from candela import queries
from candela.operators.calendar import missing_ranges, rule_violations
from candela.queries_sql import oracle_queries
from candela.sources import store
from helpers import ROUNDED, compare_rows, data_dir, duck

BARS = "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume long, ticker string"


def bar(day: str, ticker: str, low: float = 1.0):
    return dt.datetime.fromisoformat(day), 2.0, 3.0, low, 2.0, 10, ticker


def test_weekend_bars_do_not_split_or_hide_missing_days(spark):
    # 2024-01-05 is a Friday; A has every trading day, B begins and ends on weekends.
    days = ["2024-01-04", "2024-01-05", "2024-01-08", "2024-01-09", "2024-01-10"]
    rows = [bar(day, "A") for day in days] + [bar(day, "B") for day in ("2024-01-03", "2024-01-06", "2024-01-10")]
    rows += [bar(day, "C") for day in ("2024-01-06", "2024-01-09", "2024-01-13")]
    found = {tuple(row) for row in missing_ranges(spark.createDataFrame(rows, BARS)).collect()}
    day = dt.date.fromisoformat
    assert found == {
        ("B", day("2024-01-04"), day("2024-01-09"), 4),
        ("C", day("2024-01-08"), day("2024-01-08"), 1),
        ("C", day("2024-01-10"), day("2024-01-10"), 1),
    }


def test_a_bar_breaks_several_rules(spark):
    rows = [bar("2024-01-06", "A", low=5.0), bar("2024-01-08", "A"), bar("2024-01-09", "B"), bar("2024-01-09T03:00", "B")]
    found = sorted((row.ticker, row.rule) for row in rule_violations(spark.createDataFrame(rows, BARS)).collect())
    broken = ["close_outside_range", "high_below_low", "open_outside_range", "weekend"]
    assert found == [("A", rule) for rule in broken] + [("B", "repeated_day")] * 2


def test_odd_tables_match_sql(spark):
    con = duck(data_dir("odd"))
    for name in ("weekly_market_run", "bar_rule_violations", "backfill_requests"):
        got = getattr(queries, name)(spark, data_dir("odd")).toPandas()
        want = con.execute(oracle_queries()[name]).df()
        assert not compare_rows(got, want, rounded=ROUNDED), name
