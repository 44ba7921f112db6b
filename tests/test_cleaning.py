"""Known answers for typing, deduplication, filling, purging and jump detection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.operators import audits, quality, selection

RAW = (
    "seq bigint, delivery_id bigint, Date timestamp_ntz, Open string, High double, Low double, Close double, "
    "Volume string, ticker string, adj_close double, vendor_payload string"
)
D = [dt.datetime(2024, 1, d) for d in range(1, 10)]
NAN = float("nan")


def raw(spark, rows):
    """rows: (seq, day index, Open text, High, Low, Close, Volume text, ticker)."""
    full = [(s, 1, D[i] if i is not None else None, o, h, lo, c, v, t, None, None) for s, i, o, h, lo, c, v, t in rows]
    return spark.createDataFrame(full, RAW)


def test_coercion(spark):
    df = raw(
        spark,
        [
            (1, 0, "12.5", 1.0, 1.0, 1.0, "12.7", "A"),
            (2, 1, "n/a", NAN, 1.0, 1.0, "x", "A"),
            (3, 2, "NaN", 1.0, 1.0, 1.0, None, "A"),
            (4, 3, "12,34", 1.0, 1.0, 1.0, "1e", "A"),
            (5, 4, "1e3", 1.0, 1.0, 1.0, "-3", "A"),
            (6, 5, "", 1.0, 1.0, 1.0, "", "A"),
            (7, 6, "-", 1.0, 1.0, 1.0, "1e3", "A"),
        ],
    )
    out = selection.coerce_types(df).orderBy("seq").collect()
    assert [r.Open for r in out] == [12.5, None, None, None, 1000.0, None, None]
    assert [r.High for r in out] == [1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0]
    assert [r.Volume for r in out] == [12, 0, 0, 0, -3, 0, 1000]


def test_blank_rows_dropped_partial_rows_stay(spark):
    df = raw(
        spark,
        [
            (1, 0, None, None, NAN, None, None, "A"),
            (2, 1, "", None, None, None, None, "A"),
            (3, 2, None, None, None, None, "5", "A"),
        ],
    )
    assert [r.seq for r in selection.drop_empty_bars(df).orderBy("seq").collect()] == [2, 3]


def test_first_arrival_wins_even_with_missing_prices(spark):
    df = raw(
        spark,
        [
            (1, 0, "10", 10.0, 10.0, 10.0, "1", "A"),
            (5, 1, "99", 99.0, 99.0, 99.0, "1", "A"),
            (3, 1, None, None, None, None, "1", "A"),
        ],
    )
    out = quality.clean(df).orderBy("Date").collect()
    # Day 2 arrived first without prices, so it is filled from day 1.
    assert [r.Close for r in out] == [10.0, 10.0]


def test_gaps_fill_forward_then_backward(spark):
    closes = [None, 10.0, None, 12.0, None]
    df = raw(spark, [(i + 1, i, "1", 1.0, 1.0, c, "1", "A") for i, c in enumerate(closes)])
    out = quality.clean(df).orderBy("Date").collect()
    assert [r.Close for r in out] == [10.0, 10.0, 10.0, 12.0, 12.0]


def test_unfillable_ticker_disappears(spark):
    rows = [(i + 1, i, "1", 1.0, None, 1.0, "1", "A") for i in range(3)]
    rows += [(10 + i, i, "2", 2.0, 2.0, 2.0, "1", "B") for i in range(3)]
    df = raw(spark, rows)
    out = quality.clean(df)
    assert sorted({r.ticker for r in out.collect()}) == ["B"]
    assert out.count() == 3
    missing = audits.unfillable_tickers(quality.dedup_first(quality.prepare_raw(df).select("seq", "Date", "Open", "High", "Low", "Close", "Volume", "ticker")))
    assert [(r.ticker, r.rows, r.missing) for r in missing.collect()] == [("A", 3, "Low")]


def test_jump_boundary_keeps_rows(spark):
    closes = [100.0, 150.0, 226.0, 100.0]
    df = raw(spark, [(i + 1, i, "1", 1.0, 1.0, c, "1", "A") for i, c in enumerate(closes)])
    bars = quality.clean(df)
    flags = quality.flag_jumps(bars).orderBy("Date").collect()
    assert [r.is_jump for r in flags] == [False, False, True, True]
    assert bars.count() == 4


def test_jump_after_zero_close(spark):
    closes = [0.0, 0.0, 5.0]
    df = raw(spark, [(i + 1, i, "1", 1.0, 1.0, c, "1", "A") for i, c in enumerate(closes)])
    flags = quality.flag_jumps(quality.clean(df)).orderBy("Date").collect()
    assert [r.is_jump for r in flags] == [False, False, True]


def _causes_by_hand(closes):
    """Brute-force classification of each jump in one series of closes."""

    def jumped(cur, prev):
        if prev is None:
            return False
        return cur != 0 if prev == 0 else abs(cur / prev - 1) > 0.5

    out = []
    for i in range(1, len(closes)):
        if not jumped(closes[i], closes[i - 1]):
            continue
        if i >= 2 and jumped(closes[i - 1], closes[i - 2]) and not jumped(closes[i], closes[i - 2]):
            cause = "reversal"
        elif i + 1 == len(closes):
            cause = "unconfirmed"
        elif not jumped(closes[i + 1], closes[i - 1]):
            cause = "spike"
        else:
            cause = "persistent"
        out.append((i, cause))
    return out


@pytest.mark.parametrize(
    "closes",
    [
        [100.0, 300.0, 101.0, 100.0],  # a one-bar spike and its reversal
        [100.0, 33.0, 34.0, 33.5],  # a three-for-one split that holds
        [100.0, 100.0, 160.0],  # a jump on the last bar
        [100.0, 150.0, 100.0],  # exactly 50% is not a jump
        [0.0, 5.0, 0.0, 5.0, 0.0],  # alternating off zero
        [10.0, 30.0, 90.0, 10.0],  # two jumps up, then back down
        [7.0],  # a single bar
    ],
)
def test_jump_causes_match_brute_force(spark, closes):
    df = raw(spark, [(i + 1, i, "1", 1.0, 1.0, c, "1", "A") for i, c in enumerate(closes)])
    got = [(D.index(r.Date), r.cause) for r in audits.jump_causes(quality.clean(df)).orderBy("Date").collect()]
    assert got == _causes_by_hand(closes)


def test_jump_causes_known_answers(spark):
    rows = [(i + 1, i, "1", 1.0, 1.0, c, "1", "A") for i, c in enumerate([100.0, 300.0, 101.0, 100.0])]
    rows += [(10 + i, i, "1", 1.0, 1.0, c, "1", "B") for i, c in enumerate([100.0, 33.0, 34.0])]
    out = audits.jump_causes(quality.clean(raw(spark, rows))).orderBy("ticker", "Date").collect()
    assert [(r.ticker, r.prev_close, r.Close, r.next_close, r.cause) for r in out] == [
        ("A", 100.0, 300.0, 101.0, "spike"),
        ("A", 300.0, 101.0, 100.0, "reversal"),
        ("B", 100.0, 33.0, 34.0, "persistent"),
    ]
    assert out[0].move == pytest.approx(2.0)


def test_null_dates_form_one_group_and_sort_last(spark):
    df = raw(
        spark,
        [
            (1, None, "1", 1.0, 1.0, 7.0, "1", "A"),
            (2, None, "1", 1.0, 1.0, 8.0, "1", "A"),
            (3, 0, "1", 1.0, 1.0, 5.0, "1", "A"),
        ],
    )
    out = quality.sort_bars(quality.clean(df)).collect()
    assert [(r.Date, r.Close) for r in out] == [(D[0], 5.0), (None, 7.0)]


def test_missing_columns_are_named(spark):
    df = raw(spark, [(1, 0, "1", 1.0, 1.0, 1.0, "1", "A")]).drop("Volume", "Low")
    with pytest.raises(ValueError, match="Low, Volume"):
        quality.clean(df)


def test_clean_is_idempotent(spark):
    df = raw(spark, [(i + 1, i % 5, str(i), float(i), None if i == 2 else 1.0, float(i % 3), "1", "A") for i in range(8)])
    once = quality.clean(df)
    again = quality.clean(once.withColumn("seq", F.lit(1).cast("bigint")))
    assert sorted(once.collect()) == sorted(again.select(*once.columns).collect())


def test_cleaning_report_counts(spark):
    rows = [
        (1, 0, "1", 1.0, 1.0, 100.0, "1", "A"),
        (2, 0, "1", 1.0, 1.0, 999.0, "1", "A"),  # a later copy of day 1
        (3, 1, "1", 1.0, 1.0, 151.0, "1", "A"),  # jump of 51%
        (4, 2, None, None, None, None, None, "A"),  # blank row
        (5, 0, "1", 1.0, None, 3.0, "1", "B"),  # B lacks Low everywhere
    ]
    report = {r.ticker: r for r in audits.cleaning_report(raw(spark, rows)).collect()}
    a, b, total = report["A"], report["B"], report[None]
    assert (a.rows_in, a.duplicates_removed, a.unfilled_cells, a.jumps, a.rows_out) == (3, 1, 0, 1, 2)
    assert (b.rows_in, b.duplicates_removed, b.unfilled_cells, b.jumps, b.rows_out) == (1, 0, 1, 0, 0)
    assert (total.rows_in, total.duplicates_removed, total.unfilled_cells, total.jumps, total.rows_out) == (4, 1, 1, 1, 2)


def test_lookback_is_calendar_years(spark):
    rows = [(1, 1, dt.datetime(2022, 2, 28), "1", 1.0, 1.0, 1.0, "1", "A", None, None),
            (2, 1, dt.datetime(2022, 3, 1), "1", 1.0, 1.0, 1.0, "1", "A", None, None),
            (3, 1, dt.datetime(2024, 2, 29), "1", 1.0, 1.0, 1.0, "1", "A", None, None),
            (4, 1, None, "1", 1.0, 1.0, 1.0, "1", "A", None, None)]
    df = spark.createDataFrame(rows, RAW)
    kept = selection.lookback_period(df, "2024-02-29 00:00:00", "2y")
    # 2024-02-29 minus two years is 2022-02-28, an exclusive bound.
    assert sorted(r.seq for r in kept.collect()) == [2, 3]


def test_adjust_prices(spark):
    rows = [(1, 1, D[0], "10", 12.0, 8.0, 10.0, "1", "A", 5.0, None),
            (2, 1, D[1], "10", 12.0, 8.0, 0.0, "1", "A", 5.0, None),
            (3, 1, D[2], "10", 12.0, 8.0, 10.0, "1", "A", NAN, None)]
    df = selection.coerce_types(spark.createDataFrame(rows, RAW))
    out = selection.adjust_prices(df).orderBy("seq").collect()
    assert [(r.Open, r.High, r.Low, r.Close) for r in out] == [
        (5.0, 6.0, 4.0, 5.0),
        (10.0, 12.0, 8.0, 0.0),
        (10.0, 12.0, 8.0, 10.0),
    ]


def test_clean_reports_jumps_through_an_observation(spark):
    from pyspark.sql import Observation

    closes = [100.0, 150.0, 226.0, 100.0]
    df = raw(spark, [(i + 1, i, "1", 1.0, 1.0, c, "1", "A") for i, c in enumerate(closes)])
    seen = Observation("cleaning")
    bars = quality.clean(df, observation=seen)
    assert bars.count() == 4
    assert seen.get == {"rows_out": 4, "jumps": 2}


def test_union_of_nothing_fails(spark):
    empty = raw(spark, [(1, 0, "1", 1.0, 1.0, 1.0, "1", "A")]).where("false")
    lines = spark.createDataFrame([], "delivery_id bigint, line_no int, line string")
    from candela.sources import landed_csv

    with pytest.raises(ValueError):
        selection.union_feeds(empty, landed_csv.ingest_landed_csv(lines))


def test_stale_tickers(spark):
    as_of = dt.datetime(2024, 1, 9)
    rows = [(1, 8, "1", 1.0, 1.0, 1.0, "1", "FRESH")]  # a bar on the as-of day
    rows += [(2, 0, "1", 1.0, 1.0, 1.0, "1", "OLD")]  # eight days behind
    rows += [(3, 1, "1", 1.0, 1.0, 1.0, "1", "WEEK"), (4, 1, "1", 1.0, 1.0, 1.0, "1", "WEEK")]  # exactly seven, twice
    rows += [(5, 5, "1", 1.0, None, 1.0, "1", "NOLOW"), (6, 6, "1", 1.0, None, 1.0, "1", "NOLOW")]  # never cleanable
    rows += [(7, 0, None, None, None, None, None, "BLANK")]  # only a blank row
    rows += [(8, 2, "1", 1.0, 1.0, 1.0, "1", "GAPPY"), (9, 7, "1", 1.0, None, 1.0, "1", "GAPPY")]  # newest bar gets filled
    rows += [(10, 8, "1", 1.0, 1.0, 1.0, "1", "ELSEWHERE")]  # not requested
    feed = raw(spark, rows)
    names = ["FRESH", "OLD", "WEEK", "NOLOW", "BLANK", "GAPPY", "ABSENT", "ABSENT", None]
    universe = spark.createDataFrame([(t, "w") for t in names] + [("ELSEWHERE", "x")], "ticker string, watchlist string")
    got = {r.ticker: (r.last_date, r.days_behind, r.status) for r in audits.stale_tickers(feed, universe, as_of, 7, "w").collect()}
    assert got == {
        "OLD": (D[0], 8, "stale"),
        "NOLOW": (None, None, "no_bars"),
        "BLANK": (None, None, "no_bars"),
        "ABSENT": (None, None, "no_bars"),
    }
    earlier = {r.ticker: r.status for r in audits.stale_tickers(feed, universe, dt.datetime(2024, 1, 3), 1, "w").collect()}
    # FRESH's only bar comes after this as-of time; WEEK is one day behind, the limit.
    assert earlier == {"NOLOW": "no_bars", "BLANK": "no_bars", "ABSENT": "no_bars", "FRESH": "no_bars", "OLD": "stale"}
