"""Round trips through the published store, refreshes and the summary CSV."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candela import queries
from candela.operators import indicators, reports
from candela.schema import CLEAN_BARS, ENRICHED_BARS
from candela.sources import store, tables
from helpers import compare_rows, data_dir

BARS = "Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint, ticker string"
AWKWARD = ["0700", "^BVSP", "BRL=X", "PETR4.SA", "a b"]


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="candela-store-", dir="/tmp")


def enriched(spark, tickers=AWKWARD, n=5):
    rows = [
        (dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i + k, 100 + i, t)
        for k, t in enumerate(tickers)
        for i in range(n)
    ]
    return indicators.add_indicators(spark.createDataFrame(rows, BARS))


def test_round_trip_keeps_ticker_text(spark):
    path = os.path.join(fresh_dir(), "dataset")
    df = enriched(spark)
    store.publish_dataset(df, path)
    back = store.load_all(spark, path)
    assert back.schema == ENRICHED_BARS
    assert sorted(back.collect()) == sorted(df.collect())
    # Publishing again replaces, it does not add.
    store.publish_dataset(df, path)
    assert store.load_all(spark, path).count() == df.count()


def test_stray_files_in_the_root_are_ignored(spark):
    path = os.path.join(fresh_dir(), "dataset")
    df = enriched(spark)
    store.publish_dataset(df, path)
    with open(os.path.join(path, "summary.csv"), "w") as f:
        f.write("ticker,Close\nA,1.0\n")
    assert store.load_all(spark, path).count() == df.count()


def test_append_doubles_rows(spark):
    path = os.path.join(fresh_dir(), "dataset")
    df = enriched(spark)
    store.publish_dataset(df, path, mode="append")
    store.publish_dataset(df, path, mode="append")
    assert store.load_all(spark, path).count() == 2 * df.count()


def test_load_ticker_reads_one_folder(spark):
    path = os.path.join(fresh_dir(), "dataset")
    df = enriched(spark)
    store.publish_dataset(df, path)
    one = store.load_ticker(spark, "^BVSP", path)
    assert {r.ticker for r in one.collect()} == {"^BVSP"}
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "^BVSP" in plan
    assert store.load_ticker(spark, "", path).count() == df.count()
    with pytest.raises(FileNotFoundError):
        store.load_ticker(spark, "NOPE", path)


def test_summary_csv_round_trip(spark):
    path = os.path.join(fresh_dir(), "summary")
    summary = reports.ticker_summary(enriched(spark))
    store.write_summary_csv(summary, path, "2026-12-31T21:30:00.000000")
    store.write_summary_csv(summary, path, "2026-12-31T21:30:00.000000")
    back = store.read_summary_csv(spark, path)
    assert back.count() == len(AWKWARD)
    assert {r.updated_at for r in back.collect()} == {"2026-12-31T21:30:00.000000"}
    got = back.drop("updated_at").orderBy("ticker").collect()
    assert got == summary.orderBy("ticker").collect()


def d(i: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1) + dt.timedelta(days=i)


def _raw(spark, rows):
    schema = (
        "seq bigint, delivery_id bigint, Date timestamp_ntz, Open string, High double, Low double, Close double, "
        "Volume string, ticker string, adj_close double, vendor_payload string"
    )
    return spark.createDataFrame(rows, schema)


def test_landed_files_read_by_name_with_declared_schema(spark):
    from candela.sources import tables

    base = fresh_dir()
    rows = _raw(spark, [(1, 1, d(0), "1.5", 2.0, 1.0, 1.5, "10", "A", None, None)])
    rows.drop("vendor_payload").select("ticker", "Close", "seq", "Date", "Open", "Volume").write.json(f"{base}/json")
    rows.write.parquet(f"{base}/parquet")
    got_json = tables.read_landed_files(spark, f"{base}/json", "json").collect()
    got_parquet = tables.read_landed_files(spark, [f"{base}/parquet"], "parquet").collect()
    assert got_json[0].Close == 1.5 and got_json[0].High is None and got_json[0].Date == d(0)
    assert got_parquet == rows.collect()
    with pytest.raises(ValueError):
        tables.read_landed_files(spark, base, "xml")


def test_feed_files_without_a_required_column_fail(spark):
    base = tempfile.mkdtemp(prefix="candela-feed-", dir="/tmp")
    tables.quote_feed(spark, data_dir("sf0.001")).drop("Low", "Volume").write.parquet(f"{base}/quote_feed.parquet")
    with pytest.raises(ValueError, match="Low, Volume"):
        queries.clean_bars(spark, base)


def test_summary_keeps_spaces_in_tickers(spark):
    path = tempfile.mkdtemp(prefix="candela-summary-", dir="/tmp") + "/summary"
    summary = reports.ticker_summary(queries.add_indicators(spark, data_dir("sf0.001"))).limit(1)
    spaced = summary.withColumn("ticker", F.lit(" A "))
    store.write_summary_csv(spaced, path, "2026-01-01T00:00:00")
    assert [r.ticker for r in store.read_summary_csv(spark, path).collect()] == [" A "]


def test_a_touched_ticker_without_rows_is_no_longer_published(spark):
    path = tempfile.mkdtemp(prefix="candela-gone-", dir="/tmp") + "/dataset"
    bars = queries.add_indicators(spark, data_dir("sf0.001"))
    store.publish_dataset(bars, path)
    names = sorted(r.ticker for r in bars.select("ticker").distinct().collect())
    gone, kept = "^XBR50", next(x for x in names if x != "^XBR50")
    touched = spark.createDataFrame([(gone,), (kept,), ("never seen",)], "ticker string")
    store.replace_tickers(spark, store.load_ticker(spark, kept, path), touched, path)
    assert sorted(r.ticker for r in store.load_all(spark, path).select("ticker").distinct().collect()) == [x for x in names if x != gone]
    with pytest.raises(FileNotFoundError):
        store.load_ticker(spark, gone, path)


def test_many_folders_are_listed_by_few_tasks(spark):
    path = os.path.join(fresh_dir(), "dataset")
    tickers = 4 * spark.sparkContext.defaultParallelism + 40
    rows = [(d(0), 1.0, 1.0, 1.0, 1.0, 1, f"T{n}") for n in range(tickers)]
    store.publish_dataset(spark.createDataFrame(rows, CLEAN_BARS), path)
    usual = spark.conf.get(store.LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        bars = store.load_all(spark, path, CLEAN_BARS)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) < tickers
    assert bars.count() == tickers and spark.conf.get(store.LISTING_TASKS) == usual
