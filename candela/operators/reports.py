"""Reports over enriched bars: latest values, signals, rebased prices, correlations.

Per-ticker reports are aggregations keyed by ticker. When they follow the
indicator windows, the data is already partitioned by ticker and Spark adds
no exchange; otherwise the partial aggregate shrinks each task's rows to one
per ticker before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import ABNORMAL_VOLUME_RATIO, RSI_OVERBOUGHT, RSI_OVERSOLD, SIGNAL_COLUMNS, TRAILING_DAYS, Windows
from candela.functions import drop_suffix, last_valid, running, safe_divide, whole_series
from candela.operators.joins import join_small
from candela.session import checkpoint_root

SUMMARY_COLUMNS = Windows().summary_columns

# Tickers in one block of the correlation grid.
CORRELATED_TOGETHER = 512

SNAPSHOT_COLUMNS = [
    "Close",
    "daily_return",
    "cumulative_return",
    "rsi_14",
    "volume_ratio",
    "golden_cross",
    "death_cross",
    "rsi_oversold",
    "rsi_overbought",
]


def ticker_summary(enriched: DataFrame, columns: list[str] = SUMMARY_COLUMNS) -> DataFrame:
    """One row per ticker: each column's latest non-missing value.

    Columns are taken independently, so an older RSI can stand beside today's
    close. Columns absent from the input are left out. Rows without a date
    are ignored.
    """
    present = [c for c in columns if c in enriched.columns]
    return enriched.groupBy("ticker").agg(*[last_valid(c) for c in present])


def latest_snapshot(enriched: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Latest known values per ticker: its greatest date plus each column's latest non-missing value."""
    present = [c for c in columns if c in enriched.columns]
    return enriched.groupBy("ticker").agg(F.max("Date").alias("Date"), *[last_valid(c) for c in present])


def _flags_long(df: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Unpivot the signal flags present in `df` into (keys..., signal) rows where the flag is true."""
    flags = [c for c in SIGNAL_COLUMNS if c in df.columns]
    if not flags:
        return df.select(*keys, F.lit(None).cast("string").alias("signal"), *(extra or [])).where(F.lit(False))
    entries = F.array(*[F.struct(F.lit(c).alias("signal"), F.col(c).alias("on")) for c in flags])
    long = df.select(*keys, *(extra or []), F.inline(entries))
    return long.where(F.col("on")).drop("on")


def active_signals(snapshot: DataFrame) -> DataFrame:
    """(signal, ticker) for every flag set on a ticker's latest bar; quiet signals give no row."""
    return _flags_long(snapshot, ["ticker"]).select("signal", "ticker")


def latest_signals_report(signals: DataFrame) -> DataFrame:
    """One row per active signal with its tickers sorted by code point and joined by ', '.

    This is the printed list, so each signal's tickers are gathered into one
    string; its size is bounded by the number of distinct tickers.
    """
    return signals.groupBy("signal").agg(
        F.array_join(F.sort_array(F.collect_list("ticker")), ", ").alias("tickers")
    )


def signal_events(enriched: DataFrame) -> DataFrame:
    """Every signal that fired in the whole history: (ticker, Date, signal, Close)."""
    return _flags_long(enriched, ["ticker", "Date"], ["Close"]).select("ticker", "Date", "signal", "Close")


def abnormal_volume_days(enriched: DataFrame, threshold: float = ABNORMAL_VOLUME_RATIO) -> DataFrame:
    """Bars whose rounded volume ratio is strictly above the threshold (1.5)."""
    return enriched.where(F.col("volume_ratio") > F.lit(threshold)).select(
        "ticker", "Date", "Volume", "volume_sma_20", "volume_ratio"
    )


def ticker_labels(bars: DataFrame) -> DataFrame:
    """Distinct tickers and a label without the literal exchange suffix."""
    return bars.select("ticker").distinct().withColumn("label", drop_suffix(F.col("ticker")))


def rebase_100(bars: DataFrame) -> DataFrame:
    """Close over the close on the ticker's earliest date, times 100; NULL if that close is 0."""
    dated = bars.where(F.col("Date").isNotNull())
    first_close = F.first("Close").over(running())
    return dated.select(
        "ticker",
        drop_suffix(F.col("ticker")).alias("label"),
        "Date",
        (safe_divide(F.col("Close"), first_close) * F.lit(100.0)).alias("rebased"),
    )


def trailing_window(bars: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Each ticker's rows within `days` x 24 hours before its own latest bar.

    The lower bound is exclusive and the latest bar is included; rows without
    a date are dropped.
    """
    anchor = F.max("Date").over(whole_series())
    dated = bars.where(F.col("Date").isNotNull())
    kept = dated.withColumn("_anchor", anchor).where(
        F.col("Date") > F.col("_anchor") - F.make_dt_interval(F.lit(days))
    )
    return kept.drop("_anchor")


def indicator_panel(enriched_one: DataFrame, days: int = TRAILING_DAYS, rsi_col: str = "rsi_14") -> DataFrame:
    """Chart data for one ticker: trailing close, averages, bands, RSI and its zone.

    Indicators must come from the ticker's full history; only the rows shown
    are cut to the trailing window. Absent average or band columns are left
    out; without an RSI column there is nothing to chart.
    """
    if rsi_col not in enriched_one.columns:
        raise ValueError(f"no {rsi_col} column to chart")
    kept = trailing_window(enriched_one, days)
    optional = [c for c in ("sma_20", "sma_50", "bb_upper", "bb_lower") if c in kept.columns]
    r = F.col(rsi_col)
    zone = F.when(r > F.lit(RSI_OVERBOUGHT), F.lit("overbought")).when(r < F.lit(RSI_OVERSOLD), F.lit("oversold"))
    return kept.select("Date", "Close", *optional, rsi_col, zone.alias("zone"))


def _daily_returns(enriched: DataFrame, tickers: DataFrame | None) -> DataFrame:
    rets = enriched.where(F.col("daily_return").isNotNull()).select("Date", "ticker", "daily_return")
    if tickers is not None:
        rets = join_small(rets, tickers.select("ticker").distinct(), "ticker", "left_semi")
    return rets


def returns_pivot(enriched: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """The date x label matrix of daily returns as its non-empty cells.

    label drops the literal exchange suffix; a cell is the mean of the non-NULL
    returns sharing its date and label.
    """
    rets = _daily_returns(enriched, tickers).withColumn("label", drop_suffix(F.col("ticker")))
    return rets.groupBy("Date", "label").agg(F.avg("daily_return").alias("daily_return"))


def returns_matrix(enriched: DataFrame, labels: list[str], tickers: DataFrame | None = None) -> DataFrame:
    """The same cells as `returns_pivot`, pivoted to one column per label, one row per date.

    `labels` names the columns (pivoting needs them up front, so no extra
    pass discovers them); dates with no value for any of them are dropped.
    """
    cells = returns_pivot(enriched, tickers)
    wide = cells.groupBy("Date").pivot("label", labels).agg(F.first("daily_return"))
    present = F.lit(False)
    for name in labels:
        present = present | F.col(f"`{name}`").isNotNull()
    return wide.where(present)


def _returns_by_date(series: pa.Table, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row for each ticker with its returns less their mean, 0 where it has none, and 1 where it has one."""
    lists = series["returns"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    place = np.searchsorted(dates, _dates(series))
    values = np.zeros((len(lists), len(dates)))
    held = np.zeros_like(values)
    held[owner, place] = 1
    values[owner, place] = lists.flatten().field("r").to_numpy()
    means = values.sum(axis=1) / np.maximum(held.sum(axis=1), 1)
    return (values - means[:, None]) * held, held


def _dates(series: pa.Table) -> np.ndarray:
    return series["returns"].combine_chunks().flatten().field("Date").cast(pa.int64()).to_numpy()


def _correlations(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> np.ndarray:
    """Correlation of each row of `a` with each of `b` over the columns that both hold; NaN where it is undefined.

    All sums over shared dates are matrix products with the masks. Where they cancel almost to zero, as for a ticker
    that hardly moved on the shared dates, the pair is computed again by itself.
    """
    shared = np.maximum(in_a @ in_b.T, 1)
    sum_a, sum_b, square_a, square_b = a @ in_b.T, in_a @ b.T, (a * a) @ in_b.T, in_a @ (b * b).T
    spread_a, spread_b = square_a - sum_a * sum_a / shared, square_b - sum_b * sum_b / shared
    both = a @ b.T - sum_a * sum_b / shared
    doubtful = (spread_a <= 1e-6 * square_a) | (spread_b <= 1e-6 * square_b)
    found = both / np.sqrt(np.where(doubtful, 1, spread_a * spread_b))
    found[doubtful] = np.nan
    for i, j in np.argwhere(doubtful & (shared >= 2)):
        dates = (in_a[i] > 0) & (in_b[j] > 0)
        x, y = a[i, dates], b[j, dates]
        if len(x) > 1 and np.ptp(x) > 0 and np.ptp(y) > 0:
            x, y = x - x.mean(), y - y.mean()
            found[i, j] = (x @ y) / np.sqrt((x @ x) * (y @ y))
    return found


def _correlate_blocks(series: pa.Table) -> pa.Table:
    """Correlations between the tickers of two blocks, in both directions; of all tickers where it is one block."""
    same = series["i"][0].as_py() == series["j"][0].as_py()
    left = series.filter(pc.equal(series["block"], series["i"]))
    right = left if same else series.filter(pc.equal(series["block"], series["j"]))
    dates = np.unique(np.concatenate([_dates(left), _dates(right)]))
    found = _correlations(*_returns_by_date(left, dates), *_returns_by_date(right, dates))
    if same:
        np.fill_diagonal(found, np.where(np.isnan(np.diagonal(found)), np.nan, 1.0))
    names = [x["ticker"].combine_chunks() for x in (left, right)]
    at = [pa.array(x.ravel()) for x in np.indices(found.shape)]
    one = pa.table({"ticker_a": names[0].take(at[0]), "ticker_b": names[1].take(at[1]), "correlation": pa.array(found.ravel(), from_pandas=True)})
    return one if same else pa.concat_tables([one, one.select([1, 0, 2]).rename_columns(one.column_names)])


def return_correlation(enriched: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of daily returns for every ordered ticker pair, diagonal included.

    Each pair uses only the dates both tickers have (pairwise deletion). NULL
    with fewer than two shared dates or zero variance on them; the diagonal is
    1 where defined.

    No pairs are formed per date. Each ticker's returns become one list, and tickers are dealt into blocks. For every
    two blocks one task computes all correlations between them by matrix products, so a list is sent once per
    block. `tickers` (a watchlist) bounds the output, which is the grid of all pairs.
    """
    cells = _daily_returns(enriched, tickers).groupBy("Date", "ticker").agg(F.avg("daily_return").alias("r"))
    dated = F.when(F.col("Date").isNotNull(), F.struct("Date", "r"))
    checkpoint_root(enriched.sparkSession)
    series = cells.groupBy("ticker").agg(F.collect_list(dated).alias("returns")).checkpoint()  # one value for each trading day
    blocks = max(1, -(-series.count() // CORRELATED_TOGETHER))
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks))
    others = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    met = F.transform(others, lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    placed = series.withColumn("block", block).select("ticker", "returns", "block", F.inline(met))
    return placed.groupBy("i", "j").applyInArrow(_correlate_blocks, "ticker_a string, ticker_b string, correlation double")
