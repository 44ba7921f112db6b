"""The analysis run over the published dataset.

Each report reloads the dataset, as a separate reader would, and is a plain
DataFrame; nothing is collected or drawn here. `analysis_reports` also gives
one long table that holds every report, for storing or diffing a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import TRAILING_DAYS
from candela.operators import reports
from candela.session import checkpoint_root
from candela.sources import store


def run_analysis(
    spark: SparkSession,
    dataset_path: str,
    panel_ticker: str,
    correlation_tickers: DataFrame | None = None,
    days: int = TRAILING_DAYS,
) -> dict[str, DataFrame]:
    """Latest values, active signals, rebased prices, one ticker's panel and return correlations."""
    checkpoint_root(spark)
    # One row per ticker, from which three reports follow; it is kept, so that they don't read all files again.
    snapshot = reports.latest_snapshot(store.load_all(spark, dataset_path)).checkpoint()
    signals = reports.active_signals(snapshot)
    return {
        "latest_snapshot": snapshot,
        "active_signals": signals,
        "latest_signals_report": reports.latest_signals_report(signals),
        "rebase_100": reports.rebase_100(store.load_all(spark, dataset_path)),
        "indicator_panel": reports.indicator_panel(store.load_ticker(spark, panel_ticker, dataset_path), days),
        "return_correlation": reports.return_correlation(store.load_all(spark, dataset_path), correlation_tickers),
    }


def as_long_table(parts: dict[str, DataFrame]) -> DataFrame:
    """All reports in one long table: report, ticker, other (pair ticker or signal), Date, metric, value, text.

    Every report is computed once, and each of its rows gives one row for each metric.
    """
    none = F.lit(None)

    def long(report, ticker=none, other=none, date=none, metrics=(), text=none):
        values = F.array(*(F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")) for name, value in metrics))
        return parts[report].select(
            F.lit(report).alias("report"), ticker.cast("string").alias("ticker"), other.cast("string").alias("other"),
            date.cast("timestamp_ntz").alias("Date"), F.inline(values), text.cast("string").alias("text"),
        )

    def columns(*names):
        return [(name, F.col(name)) for name in names]

    panel = [name for name in parts["indicator_panel"].columns if name not in ("Date", "zone")]
    tables = [
        long("latest_snapshot", F.col("ticker"), date=F.col("Date"), metrics=columns("Close", "daily_return", "cumulative_return", "rsi_14", "volume_ratio")),
        long("active_signals", F.col("ticker"), F.col("signal"), metrics=[("on", F.lit(1.0))]),
        long("latest_signals_report", other=F.col("signal"), metrics=[("n", F.size(F.split("tickers", ", ")))], text=F.col("tickers")),
        long("rebase_100", F.col("ticker"), F.col("label"), F.col("Date"), columns("rebased")),
        long("indicator_panel", date=F.col("Date"), metrics=columns(*panel), text=F.col("zone")),
        long("return_correlation", F.col("ticker_a"), F.col("ticker_b"), metrics=columns("correlation")),
    ]
    return reduce(DataFrame.unionByName, tables)
