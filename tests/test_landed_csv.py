"""Landed CSV lines: headers per file, quoting, quarantine reasons, and full coverage of lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candela import queries
from candela.operators import selection
from candela.sources import landed_csv, tables
from helpers import data_dir

# Made-up vendor files for the test, one delivery per file.
LINES = [
    (1, 1, "\ufeffDate,Open,High,Low,Close,Volume,ticker\r"),
    (1, 2, '2024-01-02,"12,34",13.5,12.0,13.0,1000,"AB""C.SA"\r'),
    (1, 3, ""),
    (1, 4, "02/01/2024,1,1,1,1,1,X"),
    (1, 5, "2024-01-03,1,1,1"),
    (1, 6, "2024-02-30,1,1,1,1,1,X"),
    (1, 7, "2024-01-04,,1,1,1,,X"),
    (2, 1, "ticker,Close,Volume,Date,Open,High,Low,Dividends"),
    (2, 2, "Y,5.5,7,2024-01-05,5,6,4,0.1"),
    (3, 1, "Date,Open,High,Close,Volume,ticker"),
    (3, 2, "2024-01-05,5,6,4,7,Z"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "delivery_id bigint, line_no int, line string")


def test_parsed_rows(spark):
    rows = {(r.delivery_id, r.line_no): r for r in landed_csv.ingest_landed_csv(lines(spark)).collect()}
    assert sorted(rows) == [(1, 2), (1, 7), (2, 2)]
    first = rows[(1, 2)]
    assert first.Date == dt.datetime(2024, 1, 2) and first.Open == "12,34" and first.ticker == 'AB"C.SA'
    assert first.Volume == "1000"
    assert rows[(1, 7)].Open is None and rows[(1, 7)].Volume is None
    other = rows[(2, 2)]
    assert (other.ticker, other.Close, other.Volume, other.Open, other.High, other.Low) == ("Y", "5.5", "7", "5", "6", "4")


def test_quarantine_reasons(spark):
    got = {(r.delivery_id, r.line_no): r.reason for r in landed_csv.csv_quarantine(lines(spark)).collect()}
    assert got == {(1, 4): "bad_date", (1, 5): "field_count", (1, 6): "bad_date", (3, 2): "header"}


def _keys(df):
    return {(r.delivery_id, r.line_no) for r in df.select("delivery_id", "line_no").collect()}


def test_every_non_empty_data_line_lands_once(spark):
    lc = queries.ingest_landed_csv(spark, data_dir("sf0.01"))
    qr = queries.csv_quarantine(spark, data_dir("sf0.01"))
    raw = tables.landed_csv(spark, data_dir("sf0.01"))
    first = raw.groupBy("delivery_id").agg(F.min("line_no").alias("h"))
    data = raw.join(first, "delivery_id").where((F.col("line_no") != F.col("h")) & (F.regexp_replace("line", "\r$", "") != ""))
    parsed, quarantined, expected = _keys(lc), _keys(qr), _keys(data)
    assert not parsed & quarantined and parsed | quarantined == expected


def test_union_feeds_aligns_columns(spark):
    feed = spark.createDataFrame(
        [(7, 9, dt.datetime(2024, 1, 1), "1", float("nan"), 1.0, 2.0, "5", "A", 2.5, None)],
        "seq bigint, delivery_id bigint, Date timestamp_ntz, Open string, High double, Low double, Close double, "
        "Volume string, ticker string, adj_close double, vendor_payload string",
    )
    parsed = landed_csv.ingest_landed_csv(lines(spark))
    out = selection.union_feeds(feed, parsed)
    assert out.columns == selection.UNION_COLUMNS
    rows = {(r.delivery_id, r.seq, r.line_no): r for r in out.collect()}
    assert len(rows) == 4
    assert rows[(9, 7, None)].adj_close == 2.5
    assert rows[(2, None, 2)].Close == 5.5 and rows[(2, None, 2)].adj_close is None


def test_long_quoted_lines_and_a_stray_quote(spark):
    """Lines made up for the test: 100,000 quoted characters, and a quote only at the end of the last field."""
    header = "Date,Open,High,Low,Close,Volume,ticker"
    long = "2026-01-05," + ",".join(f'"{n},5"' for n in range(5)) + ',"' + "x," * 50_000 + '"'
    stray = '2026-01-05,1,2,1,2,10,AB"'
    rows = [(1, 1, header), (1, 2, long), (1, 3, stray), (1, 4, ",".join(['"a,b"'] * 20_000))]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no int, line string")
    parsed = {r.line_no: (r.Open, r.ticker) for r in landed_csv.ingest_landed_csv(lines).collect()}
    assert parsed == {2: ("0,5", "x," * 50_000), 3: ("1", 'AB"')}
    assert [(r.line_no, r.reason) for r in landed_csv.csv_quarantine(lines).collect()] == [(4, "field_count")]
