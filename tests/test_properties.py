"""Properties over generated bar series: order independence, bounds, prefixes, symmetry."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candela.operators import indicators, quality, reports

RAW = (
    "seq bigint, delivery_id bigint, Date timestamp_ntz, Open string, High double, Low double, Close double, "
    "Volume string, ticker string, adj_close double, vendor_payload string"
)

price = st.one_of(st.none(), st.floats(min_value=0.5, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))
row = st.tuples(
    st.sampled_from(["A", "B", "0700"]),
    st.integers(min_value=0, max_value=40),
    price,
    st.sampled_from(["10", "x", None, "12.7", "n/a"]),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def build(spark, rows):
    data = [
        (i + 1, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), "1", 2.0, 0.5, close, vol, t, None, None)
        for i, (t, day, close, vol) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=60))
def test_row_order_and_partitioning_do_not_matter(spark, rows):
    df = build(spark, rows)
    shuffled = df.orderBy("seq", ascending=False).repartition(5)
    a = sorted(indicators.add_indicators(quality.clean(df)).collect())
    b = sorted(indicators.add_indicators(quality.clean(shuffled)).collect())
    assert a == b


@SETTINGS
@given(st.lists(row, min_size=1, max_size=80))
def test_bounds_and_exclusive_crosses(spark, rows):
    out = indicators.add_indicators(quality.clean(build(spark, rows))).collect()
    for r in out:
        assert r.rsi_14 is None or 0.0 <= r.rsi_14 <= 100.0
        assert not (r.golden_cross and r.death_cross)
        assert r.volume_sma_20 >= 0
        assert r.bb_upper is None or r.bb_lower <= r.bb_mid <= r.bb_upper


@SETTINGS
@given(st.lists(row, min_size=2, max_size=60), st.integers(min_value=1, max_value=40))
def test_later_bars_leave_earlier_indicators_unchanged(spark, rows, cut):
    bars = quality.clean(build(spark, rows))
    full = {(r.ticker, r.Date): r for r in indicators.add_indicators(bars).collect()}
    limit = dt.datetime(2024, 1, 1) + dt.timedelta(days=cut)
    prefix = indicators.add_indicators(bars.where(bars.Date < limit)).collect()
    for r in prefix:
        assert r == full[(r.ticker, r.Date)]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ABCD"), st.integers(0, 9), st.floats(-5, 5, allow_nan=False)), min_size=1, max_size=40))
def test_correlation_symmetric_and_bounded(spark, cells):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1) + dt.timedelta(days=d), t, float(r)) for t, d, r in cells],
        "Date timestamp_ntz, ticker string, daily_return double",
    )
    corr = {(r.ticker_a, r.ticker_b): r.correlation for r in reports.return_correlation(df).collect()}
    names = {t for t, _, _ in cells}
    assert len(corr) == len(names) ** 2
    for (a, b), v in corr.items():
        w = corr[(b, a)]
        assert (v is None) == (w is None)
        if v is not None:
            assert math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-12) and -1.0 - 1e-9 <= v <= 1.0 + 1e-9
