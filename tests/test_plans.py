"""Physical plan checks: shuffles, pushdown, pruning, and no Python in the hot path."""

from __future__ import annotations

import re

from candela import queries
from helpers import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_and_enrich_shuffle_twice_and_stay_in_the_jvm(spark):
    text = plan(queries.add_indicators(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    keys = sorted(re.sub(r"#\d+", "", e).split(", 8")[0] for e in exchanges)
    # Deduplication by (ticker, Date), then every window layer on one ticker exchange.
    assert keys == ["ticker", "ticker, Date"], exchanges
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "HashAggregate" in text


def test_lookback_filter_reaches_the_scan(spark):
    text = plan(queries.lookback_period(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*Date", text)


def test_scan_reads_only_needed_columns(spark):
    text = plan(queries.clean_bars(spark, data_dir("sf0.001")))
    read = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    assert read and all("vendor_payload" not in r and "adj_close" not in r and "delivery_id" not in r for r in read)


def test_panel_ticker_filter_is_pushed_below_the_windows(spark):
    text = plan(queries.indicator_panel(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ticker,\^XBR50\)", text)


def test_jump_causes_reuse_the_ticker_exchange(spark):
    text = plan(queries.jump_causes(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    keys = sorted(re.sub(r"#\d+", "", e).split(", 8")[0] for e in exchanges)
    # The jump windows share the ticker exchange of the fill windows.
    assert keys == ["ticker", "ticker, Date"], exchanges


def test_stale_tickers_aggregate_without_sorting_histories(spark):
    text = plan(queries.stale_tickers(spark, data_dir("sf0.001")))
    # No fill windows: the feed is only combined map-side, first by bar, then by ticker.
    assert "Window" not in text and "Sort " not in text and "SortAggregate" not in text
    assert text.count("partial_min_by") >= 1 and text.count("partial_count") >= 1


def test_repaired_prices_are_sorted_forward_and_back_only(spark):
    """Each sort of a task keeps all rows of the task in memory again."""
    text = plan(queries.repair_price_history(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Sort \[ticker", text)) == 2
    text = plan(queries.market_breadth(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Sort \[ticker", text)) == 3
    # The benchmark's own returns are computed apart.
    text = plan(queries.risk_report(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Sort \[ticker", text)) == 6
