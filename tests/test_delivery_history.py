"""Retracted deliveries, versions of bars, disagreeing vendors and compaction, on rows made up here."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from candela.operators.reconciliation import vendor_disagreements
from candela.plans import delivery_history
from candela.plans.landing_zone import landing_order
from candela.schema import DELIVERIES, ENRICHED_BARS, QUOTE_FEED
from candela.sources import compaction, store


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def landed(spark, rows):
    """(seq, delivery, landing day, bar day, close, ticker) as feed rows with their landing time."""
    feed = [(seq, delivery, day(n), "1", 1.0, 1.0, close, "5", ticker, None, None) for seq, delivery, _, n, close, ticker in rows]
    times = spark.createDataFrame([(r[0], None if r[2] is None else day(r[2])) for r in rows], "seq long, landed_at timestamp_ntz")
    return spark.createDataFrame(feed, QUOTE_FEED).join(times, "seq")


def test_versions_follow_each_other(spark):
    rows = [
        (1, 1, None, 0, 10.0, "A"), (2, 2, 5, 0, 10.0, "A"), (3, 3, 6, 0, 12.0, "A"), (4, 4, 7, 0, None, "A"), (5, 5, 8, 0, None, "A"),
        (6, 6, 9, 0, 50.0, "A"), (7, 7, 9, 0, 12.0, "A"), (8, 1, None, 0, 1.0, "B"),
    ]
    found = delivery_history.bar_versions(landed(spark, rows)).orderBy("ticker", "version").collect()
    assert [(r.ticker, r.version, r.delivery_id, r.Close, r.known_from, r.known_to) for r in found] == [
        ("A", 1, 1, 10.0, None, day(6)), ("A", 2, 3, 12.0, day(6), day(7)), ("A", 3, 4, None, day(7), day(9)), ("A", 4, 7, 12.0, day(9), None),
        ("B", 1, 1, 1.0, None, None),
    ]


def test_vendors_disagree_beyond_noise(spark):
    deliveries = spark.createDataFrame([(n, source, "csv", day(50 + n), "5d", "f") for n, source in enumerate(["x", "y", "z", "x"])], DELIVERIES)
    rows = [
        (1, 0, 0, 10.0, "100"), (2, 1, 0, 10.004, "100.9"), (3, 2, 0, 10.02, "n/a"),  # z differs from both, and sent no volume
        (4, 0, 1, 20.0, "5"), (5, 3, 1, 21.0, "5"), (6, 1, 1, 21.0, "6"),  # x corrected its close
        (7, 0, 2, 1e6, "5"), (8, 1, 2, 1e6 + 0.05, "5"), (9, 9, 2, 3.0, "5"),  # noise in a large price, and an unknown delivery
    ]
    feed = [(seq, delivery, None, day(n) + dt.timedelta(hours=delivery), "1", 1.0, 1.0, close, volume, "A") for seq, delivery, n, close, volume in rows]
    raw = spark.createDataFrame(feed, "seq long, delivery_id long, line_no int, Date timestamp_ntz, Open string, High double, Low double, Close double, Volume string, ticker string")
    found = vendor_disagreements(raw, deliveries, landing_order()).collect()
    assert sorted(((r.day - day(0).date()).days, *tuple(r)[2:]) for r in found) == [
        (0, "Close", "x", "z", 10.0, 10.02), (0, "Close", "y", "z", 10.004, 10.02), (1, "Volume", "x", "y", 5.0, 6.0),
    ]


def enriched(spark, rows):
    bars = spark.createDataFrame([(day(n) if n is not None else None, close, ticker) for n, close, ticker in rows], "Date timestamp_ntz, Close double, ticker string")
    return bars.select(*(F.col(f.name) if f.name in bars.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ENRICHED_BARS.fields))


def test_compaction_keeps_the_latest_run_and_can_be_resumed(spark):
    base = tempfile.mkdtemp(prefix="candela-compact-")
    path = f"{base}/bars"
    for run in ([(0, 1.0, "A"), (1, 1.0, "A"), (None, 1.0, "A"), (0, 1.0, "^B=1 %")], [(1, 2.0, "A"), (None, 2.0, "A"), (1, 2.0, "^B=1 %")], [(1, 3.0, "A"), (2, 3.0, "A")]):
        store.publish_dataset(enriched(spark, run), path, mode="append")

    def closes():
        return sorted((r.ticker, -1 if r.Date is None else (r.Date - day(0)).days, r.Close) for r in store.load_all(spark, path).collect())

    expected = [("A", -1, 2.0), ("A", 0, 1.0), ("A", 1, 3.0), ("A", 2, 3.0), ("^B=1 %", 0, 1.0), ("^B=1 %", 1, 2.0)]
    assert compaction.compact_dataset(spark, path, f"{base}/first") == 4
    assert closes() == expected
    assert compaction.compact_dataset(spark, path, f"{base}/second") == 0
    assert closes() == expected
    # A run that died after it had removed a ticker's folder: the staged rows put it back.
    store.publish_dataset(enriched(spark, [(0, 1.0, "^B=1 %")]), path)
    assert compaction.compact_dataset(spark, path, f"{base}/first") == 4
    assert [c for c in closes() if c[0] == "A"] == expected[:4]
