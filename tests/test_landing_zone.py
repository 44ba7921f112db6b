"""Winners among feed rows and CSV lines, and crosses that later deliveries bring or undo, on rows made up here."""

from __future__ import annotations

import datetime as dt
import tempfile

from candela.plans import landing_zone
from candela.schema import DELIVERIES, LANDED_CSV, QUOTE_FEED

HEADER = "Date,Open,High,Low,Close,Volume,ticker"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_latest_landing_wins_and_ties_go_to_csv_lines(spark):
    deliveries = spark.createDataFrame([(n, "feed", "csv", at, "5d", "f") for n, at in [(1, day(9)), (2, day(9)), (3, day(9)), (4, None), (5, day(8))]], DELIVERIES)
    feed = [(seq, delivery, day(n), "1", 1.0, 1.0, close, "5", "A", None, None) for seq, delivery, n, close in [
        (1, 1, 0, 10.0), (2, 1, 1, 11.0), (9, 1, 2, 12.0), (8, 1, 2, 13.0), (10, 4, 3, 14.0), (11, 99, 3, 15.0), (12, 5, 4, 16.0), (13, 1, 4, None),
    ]]
    lines = [(2, 1, HEADER), (2, 2, "2026-01-01,1,1,1,20,5,A"), (2, 3, "2026-01-01,1,1,1,21,5,A"), (3, 1, HEADER), (3, 2, "2026-01-01,1,1,1,22,5,A"), (3, 3, "01/02/2026,1,1,1,22,5,A"), (3, 4, "2026-01-02,1")]
    base = tempfile.mkdtemp(prefix="candela-landing-")
    found = landing_zone.run_landing_zone(
        spark, spark.createDataFrame(feed, QUOTE_FEED), spark.createDataFrame(lines, LANDED_CSV), deliveries, f"{base}/bars", f"{base}/quarantine"
    )
    # The last bar's own delivery sent no close, so it is filled from the bar before and still traced to that delivery.
    assert [(r.Close, r.delivery_id) for r in found.orderBy("Date").collect()] == [(22.0, 3), (11.0, 1), (12.0, 1), (15.0, 99), (15.0, 1)]
    left_out = sorted(tuple(r) for r in spark.read.parquet(f"{base}/quarantine").collect())
    assert left_out == [(3, 3, "bad_date", "01/02/2026,1,1,1,22,5,A"), (3, 4, "field_count", "2026-01-02,1")]
