"""Streams over a landing folder: resuming from the checkpoint equals one batch over all files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from candela import queries
from candela.operators import quality
from candela.schema import QUOTE_FEED
from candela.sources import store
from candela.streaming import feeds


def day(i: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1) + dt.timedelta(days=i)


FILES = [
    [
        (1, 1, day(0), "10", 11.0, 9.0, 10.0, "100", "A", None, None),
        (2, 1, day(1), "10", 11.0, 9.0, 10.5, "x", "A", None, None),
        (3, 1, day(0), None, None, None, None, None, "B", None, None),
        (4, 1, day(0), "20", 21.0, 19.0, 20.0, "7.9", "B", None, None),
    ],
    [
        (5, 2, day(1), "10", 11.0, 9.0, 12.0, "100", "A", None, None),
        (6, 2, day(2), "n/a", 11.0, 9.0, float("nan"), "1", "A", None, None),
        (7, 3, None, "1", 1.0, 1.0, 1.0, "1", "B", None, None),
        (8, 3, day(1), "21", 22.0, 20.0, 21.0, "9", None, None, None),
    ],
]
DELIVERIES = [(1, dt.datetime(2026, 6, 2)), (2, dt.datetime(2026, 6, 5)), (3, None)]


def land(spark, folder, index):
    spark.createDataFrame(FILES[index], QUOTE_FEED).coalesce(1).write.mode("overwrite").parquet(f"{folder}/file{index}")


def landing(spark):
    base = tempfile.mkdtemp(prefix="candela-stream-", dir="/tmp")
    os.makedirs(f"{base}/landing")
    return base


def all_rows(spark):
    return spark.createDataFrame(FILES[0] + FILES[1], QUOTE_FEED)


def deliveries(spark):
    return spark.createDataFrame(DELIVERIES, "delivery_id bigint, landed_at timestamp_ntz")


def read_stream_folder(spark, base):
    # File streams need the data files directly under the watched folder.
    return spark.readStream.schema(QUOTE_FEED).option("recursiveFileLookup", "true").parquet(f"{base}/landing")


def test_ingest_resumes_without_duplicates(spark):
    base = landing(spark)
    sink, ck = f"{base}/sink", f"{base}/ck"
    land(spark, f"{base}/landing", 0)
    feeds.streaming_ingest(read_stream_folder(spark, base), sink, ck)
    first = feeds.read_ingested(spark, sink).count()
    land(spark, f"{base}/landing", 1)
    feeds.streaming_ingest(read_stream_folder(spark, base), sink, ck)
    feeds.streaming_ingest(read_stream_folder(spark, base), sink, ck)
    got = sorted(feeds.read_ingested(spark, sink).collect())
    want = sorted(feeds.typed_bars(all_rows(spark)).collect())
    assert first == 3 and got == want


def test_coverage_resumes(spark):
    base = landing(spark)
    out, ck = f"{base}/out", f"{base}/ck"
    land(spark, f"{base}/landing", 0)
    feeds.streaming_coverage(read_stream_folder(spark, base), out, ck)
    land(spark, f"{base}/landing", 1)
    feeds.streaming_coverage(read_stream_folder(spark, base), out, ck)
    got = {r.ticker: tuple(r)[1:] for r in feeds.read_coverage(spark, out).collect()}
    # ticker: rows, blank_rows, deliveries, bars, last_seq
    assert got == {"A": (4, 0, 2, 3, 6), "B": (3, 1, 2, 1, 7)}


def test_latest_close_resumes(spark):
    base = landing(spark)
    out, ck = f"{base}/out", f"{base}/ck"
    land(spark, f"{base}/landing", 0)
    feeds.streaming_latest_close(spark, read_stream_folder(spark, base), deliveries(spark), out, ck)
    land(spark, f"{base}/landing", 1)
    feeds.streaming_latest_close(spark, read_stream_folder(spark, base), deliveries(spark), out, ck)
    got = {r.ticker: (r.last_date, r.close) for r in feeds.read_latest_close(spark, out).collect()}
    # A's latest bar is day 2 with a NaN close; B's null-date row does not count.
    assert got == {"A": (day(2), None), "B": (day(0), 20.0)}


def test_running_results_need_no_state_store(spark):
    """Three batches; a state store would leave a folder named state in the checkpoint."""
    base = landing(spark)
    for batch in (FILES[0][:2], FILES[1], FILES[0][2:]):
        spark.createDataFrame(batch, QUOTE_FEED).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        feeds.streaming_coverage(read_stream_folder(spark, base), f"{base}/coverage", f"{base}/ck1")
        feeds.streaming_latest_close(spark, read_stream_folder(spark, base), deliveries(spark), f"{base}/latest", f"{base}/ck2")
    assert {r.ticker: tuple(r)[1:] for r in feeds.read_coverage(spark, f"{base}/coverage").collect()} == {"A": (4, 0, 2, 3, 6), "B": (3, 1, 2, 1, 7)}
    assert {r.ticker: (r.last_date, r.close) for r in feeds.read_latest_close(spark, f"{base}/latest").collect()} == {"A": (day(2), None), "B": (day(0), 20.0)}
    assert not [name for _, folders, _ in os.walk(base) for name in folders if name == "state"]


def test_newest_rule_differs_from_first_arrival(spark):
    landed = all_rows(spark).join(deliveries(spark), "delivery_id", "left")
    first = {(r.ticker, r.Date): r.Close for r in quality.clean(landed).collect()}
    newest = {(r.ticker, r.Date): r.Close for r in quality.clean(landed, newest_delivery=True).collect()}
    assert first[("A", day(1))] == 10.5 and newest[("A", day(1))] == 12.0


def test_refresh_on_arrival_withdraws_a_ticker_that_loses_its_prices(spark):
    """The newer delivery, made up for the test, has no `Low` for A's only bar."""
    base = landing(spark)
    universe = spark.createDataFrame([("A", "broad"), ("B", "broad")], "ticker string, watchlist string")
    dataset, history, ck = f"{base}/dataset", f"{base}/history", f"{base}/ck"
    batches = [
        [(1, 1, day(0), "10", 11.0, 9.0, 10.0, "1", "A", None, None), (2, 1, day(0), "20", 21.0, 19.0, 20.0, "1", "B", None, None)],
        [(3, 2, day(0), "10", 11.0, None, 10.0, "1", "A", None, None)],
    ]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, QUOTE_FEED).coalesce(1).write.parquet(f"{base}/landing/file{number}")
        feeds.refresh_on_arrival(spark, read_stream_folder(spark, base), deliveries(spark), universe, history, dataset, ck)
    assert [r.ticker for r in store.load_all(spark, dataset).collect()] == ["B"]


def test_newest_delivery_is_a_hash_aggregate(spark):
    landed = quality.prepare_raw(all_rows(spark).join(deliveries(spark), "delivery_id", "left"))
    plan = quality.dedup_newest(landed)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def landed_tables(spark) -> str:
    """A folder of landed tables whose feed is a folder of several files."""
    base = landing(spark)
    for index in range(len(FILES)):
        spark.createDataFrame(FILES[index], QUOTE_FEED).coalesce(1).write.mode("append").parquet(f"{base}/quote_feed.parquet")
    deliveries(spark).write.parquet(f"{base}/deliveries.parquet")
    spark.createDataFrame([("A", "broad"), ("B", "broad")], "ticker string, watchlist string").write.parquet(f"{base}/universe.parquet")
    return base


def test_coverage_reads_a_feed_of_several_files(spark):
    got = {r.ticker: tuple(r)[1:] for r in queries.streaming_coverage(spark, landed_tables(spark)).collect()}
    assert got == {"A": (4, 0, 2, 3, 6), "B": (3, 1, 2, 1, 7)}


def test_latest_close_reads_a_feed_of_one_or_several_files(spark):
    base = landed_tables(spark)
    want = {"A": (day(2), None), "B": (day(0), 20.0)}
    assert {r.ticker: (r.last_date, r.close) for r in queries.streaming_latest_close(spark, base).collect()} == want
    single = landing(spark)
    all_rows(spark).toPandas().to_parquet(f"{single}/quote_feed.parquet", coerce_timestamps="us")
    deliveries(spark).write.parquet(f"{single}/deliveries.parquet")
    assert {r.ticker: (r.last_date, r.close) for r in queries.streaming_latest_close(spark, single).collect()} == want
