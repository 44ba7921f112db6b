"""Every named query against its DuckDB statement, over the landed tables."""

from __future__ import annotations

import pytest

from candela import queries
from candela.queries_sql import oracle_queries
from helpers import ROUNDED, compare_rows, data_dir, duck

# Queries whose inputs are prepared outside the library are checked elsewhere.
SKIP = {"load_all", "load_ticker"}
NAMES = sorted(n for n in oracle_queries() if n not in SKIP)


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.001"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, con, name):
    got = getattr(queries, name)(spark, data_dir("sf0.001")).toPandas()
    want = con.execute(oracle_queries()[name]).df()
    assert len(want.columns) == len(got.columns)
    want.columns = got.columns
    problems = compare_rows(got, want, rounded=ROUNDED)
    assert not problems, problems[:5]


def test_odd_tables_run(spark):
    """The small copy with nulls, repeated rows and repeated keys goes through the main chain."""
    odd = data_dir("odd")
    con = duck(odd)
    for name in (
        "clean_bars", "add_indicators", "ticker_summary", "cleaning_report", "jump_causes", "stale_tickers",
    ):
        got = getattr(queries, name)(spark, odd).toPandas()
        want = con.execute(oracle_queries()[name]).df()
        want.columns = got.columns
        assert not compare_rows(got, want, rounded=ROUNDED), name
