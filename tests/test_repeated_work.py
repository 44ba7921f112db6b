"""Jobs do their costly steps once: nothing is computed, read or written again for the same result."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql.readwriter import DataFrameWriter

from candela import queries
from candela.plans import analysis
from candela.schema import CLEAN_BARS, QUOTE_FEED
from candela.sources import store
from helpers import data_dir


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="candela-once-", dir="/tmp")


def d(i: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1) + dt.timedelta(days=i)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def feed(spark, *rows):
    """Rows of (seq, delivery, ticker, day, close)."""
    return spark.createDataFrame([(seq, sent, d(i), "9", 30.0, 5.0, close, "100", ticker, None, None) for seq, sent, ticker, i, close in rows], QUOTE_FEED)


def test_bars_appended_twice_are_computed_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(store, "publish_dataset", lambda df, path, mode: plans.append(plan(df)))
    monkeypatch.setattr(store, "load_all", lambda spark, path: None)
    queries.publish_append(spark, data_dir("sf0.001"))
    assert len(plans) == 2 and not any("Window" in text for text in plans)


def test_reports_on_latest_values_read_the_dataset_once(spark):
    path = f"{fresh_dir()}/dataset"
    store.publish_dataset(queries.add_indicators(spark, data_dir("sf0.001")), path)
    parts = analysis.run_analysis(spark, path, queries.PANEL_TICKER)
    assert not any("parquet" in plan(parts[name]).lower() for name in ("latest_snapshot", "active_signals", "latest_signals_report"))


def test_tasks_move_their_own_folders_into_place(spark, monkeypatch):
    options, option = {}, DataFrameWriter.option
    monkeypatch.setattr(DataFrameWriter, "option", lambda self, key, value: options.update({key: value}) or option(self, key, value))
    path = f"{fresh_dir()}/dataset"
    bars = spark.createDataFrame([(d(0), 1.0, 1.0, 1.0, 1.0, 1, name) for name in "AB"], CLEAN_BARS)
    store.publish_dataset(bars, path)
    assert options["mapreduce.fileoutputcommitter.algorithm.version"] == 2
    assert sorted(store.load_all(spark, path, CLEAN_BARS).collect()) == sorted(bars.collect())
