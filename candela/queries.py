"""Named queries: each reads the landed tables in `data_dir` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each takes the
session and the folder holding the landed tables (`quote_feed.parquet`,
`deliveries.parquet`, ...). Jobs that write (publishing, refreshes, streams)
write under a fresh folder in the session's checkpoint root and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import BAR_COLUMNS, DEFAULT_AS_OF, DEFAULT_PERIOD, ENRICHED_COLUMNS, Windows
from candela.operators import audits, backtest, calendar, indicators, price_history, quality, reconciliation, reports, selection
from candela.plans import analysis, delivery_history, landing_zone
from candela.schema import enriched_bars
from candela.session import scratch_path
from candela.sources import landed_csv as csv_source
from candela.sources import compaction, store, tables, wide
from candela.streaming import feeds

# Parameters of the named queries.
AS_OF = DEFAULT_AS_OF
PERIOD = DEFAULT_PERIOD
SINCE = "2026-10-01 00:00:00"
FEED_WATCHLIST = "broad"
# A week covers weekends and holiday runs without a bar.
STALE_AFTER_DAYS = 7
REPORT_WATCHLIST = "core"
SUMMARY_STAMP = "2026-12-31T21:30:00.000000"
# The benchmark index: the ticker the panel and single-ticker reads show.
PANEL_TICKER = "^XBR50"
LATE_DAYS = 7
# Deliveries that landed from the first of these times until before the second are taken back.
RETRACTED = ("2026-11-01 00:00:00", "2026-12-01 00:00:00")
# The runs that piled up in the dataset to compact.
APPENDED_RUNS = ("2026-06-30 00:00:00", "2026-09-30 00:00:00", "2026-12-31 00:00:00")
# Shorter windows than usual, for signals that react sooner.
FAST_WINDOWS = Windows(sma_short=10, sma_long=30, rsi_window=7, bb_window=10)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.quote_feed(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean(_feed(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_indicators(_clean(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.prepare_raw(_feed(spark, data_dir))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_first(_typed(spark, data_dir).select("seq", *BAR_COLUMNS))


def _published(spark: SparkSession, data_dir: str, name: str) -> str:
    path = scratch_path(spark, name)
    store.publish_dataset(_enriched(spark, data_dir), path)
    return path


# ---------------------------------------------------------------- raw feed


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed projected to seq and the seven bar columns, after checking they exist."""
    return selection.validate_columns(_feed(spark, data_dir))


def lookback_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows inside the two years up to the as-of time."""
    return selection.lookback_period(_feed(spark, data_dir), AS_OF, PERIOD)


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of the tickers the broad watchlist requests."""
    return selection.select_universe(_feed(spark, data_dir), tables.universe(spark, data_dir), FEED_WATCHLIST)


def drop_empty_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that carry at least one bar field."""
    return selection.drop_empty_bars(_feed(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with typed prices and volume."""
    feed = _feed(spark, data_dir).select("seq", *BAR_COLUMNS)
    return selection.coerce_types(feed).select("seq", *BAR_COLUMNS)


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed prices adjusted with the vendor's adjusted close."""
    typed = selection.coerce_types(_feed(spark, data_dir))
    return selection.adjust_prices(typed).select("seq", "ticker", "Date", "Open", "High", "Low", "Close")


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad-watchlist tickers whose newest clean bar is over a week old at AS_OF, or missing."""
    return audits.stale_tickers(_feed(spark, data_dir), tables.universe(spark, data_dir), AS_OF, STALE_AFTER_DAYS, FEED_WATCHLIST)


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows and status per ticker of the broad watchlist."""
    return audits.ingest_coverage(_feed(spark, data_dir), tables.universe(spark, data_dir), FEED_WATCHLIST)


# ---------------------------------------------------------------- cleaning


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-arrived typed row per (ticker, Date)."""
    return _deduped(spark, data_dir).select("seq", *BAR_COLUMNS)


def fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bars with prices filled within each ticker."""
    return quality.fill_prices(_deduped(spark, data_dir).select(*BAR_COLUMNS))


def drop_unfillable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled bars that have all four prices."""
    return quality.drop_unfillable(fill_prices(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean bar per (ticker, Date)."""
    return _clean(spark, data_dir)


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars ordered by ticker, then date."""
    return quality.sort_bars(_clean(spark, data_dir))


def flag_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with the close-jump flag."""
    return quality.flag_jumps(_clean(spark, data_dir)).select("ticker", "Date", "Close", "is_jump")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker and total counts of what cleaning did."""
    return audits.cleaning_report(_feed(spark, data_dir))


def jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each close jump with its previous close and move."""
    return audits.jump_audit(_clean(spark, data_dir))


def jump_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each close jump classed as spike, reversal, persistent or unconfirmed."""
    return audits.jump_causes(_clean(spark, data_dir))


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule of a sound market bar that a clean bar breaks."""
    return calendar.rule_violations(_clean(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges of trading days that a ticker lacks, to request again."""
    return calendar.missing_ranges(_clean(spark, data_dir))


def unfillable_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers cleaning removes, with the price columns they lack."""
    return audits.unfillable_tickers(_deduped(spark, data_dir))


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered more than once with differing values."""
    return audits.conflicting_redeliveries(_feed(spark, data_dir), tables.deliveries(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw cell that typing changes."""
    return audits.coercion_audit(_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars first delivered more than a week after the trading day."""
    return audits.late_arrivals(_feed(spark, data_dir), tables.deliveries(spark, data_dir), LATE_DAYS)


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file delivered."""
    return audits.delivery_profile(
        tables.deliveries(spark, data_dir), _feed(spark, data_dir), tables.landed_csv(spark, data_dir)
    )


# ---------------------------------------------------------------- indicators


def _indicator(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return _enriched(spark, data_dir).select("ticker", "Date", *cols)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-row moving averages of the close."""
    return _indicator(spark, data_dir, "sma_20", "sma_50")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row RSI."""
    return _indicator(spark, data_dir, "rsi_14")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger bands."""
    return _indicator(spark, data_dir, "bb_upper", "bb_mid", "bb_lower")


def bollinger_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close position within the bands."""
    return _indicator(spark, data_dir, "bb_pct")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day percent change of the close."""
    return _indicator(spark, data_dir, "daily_return")


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded percent return since each ticker's first bar."""
    return _indicator(spark, data_dir, "cumulative_return")


def volume_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row mean volume."""
    return _indicator(spark, data_dir, "volume_sma_20")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume over its rounded 20-row mean."""
    return _indicator(spark, data_dir, "volume_ratio")


def golden_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short average crossing above the long one."""
    return _indicator(spark, data_dir, "golden_cross")


def death_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short average crossing below the long one."""
    return _indicator(spark, data_dir, "death_cross")


def rsi_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversold and overbought flags."""
    return _indicator(spark, data_dir, "rsi_oversold", "rsi_overbought")


def add_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with all fifteen indicator and signal columns."""
    return _enriched(spark, data_dir).select(*ENRICHED_COLUMNS)


def adjusted_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars and indicators on split- and dividend-adjusted prices."""
    return indicators.add_indicators(quality.clean(_feed(spark, data_dir), adjust=True)).select(*ENRICHED_COLUMNS)


def weekly_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars with all indicators and signals, for decisions on a longer horizon."""
    return indicators.add_indicators(calendar.weekly_bars(_clean(spark, data_dir))).select(*ENRICHED_COLUMNS)


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns in the 5 and 20 bars after each signal, compared with those after any bar."""
    return backtest.signal_backtest(_enriched(spark, data_dir))


def signal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every signal that fired in the history."""
    return reports.signal_events(_enriched(spark, data_dir))


def abnormal_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with volume ratio above 1.5."""
    return reports.abnormal_volume_days(_enriched(spark, data_dir))


# ---------------------------------------------------------------- reports


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-missing values per ticker."""
    return reports.ticker_summary(_enriched(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date and values per ticker."""
    return reports.latest_snapshot(_enriched(spark, data_dir))


def active_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals shown on each ticker's latest bar."""
    return reports.active_signals(latest_snapshot(spark, data_dir))


def latest_signals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active signals with their tickers listed."""
    return reports.latest_signals_report(active_signals(spark, data_dir))


def _watchlist(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return audits.requested_tickers(tables.universe(spark, data_dir), name)


def _watchlist_enriched(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Indicators of one watchlist's tickers only.

    Each ticker's indicators depend on its own rows alone, so filtering the
    feed first is exact and keeps the other tickers out of every shuffle.
    """
    feed = selection.select_universe(_feed(spark, data_dir), tables.universe(spark, data_dir), name)
    return indicators.add_indicators(quality.clean(feed))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-return correlation of every pair of core tickers."""
    enriched = _watchlist_enriched(spark, data_dir, REPORT_WATCHLIST)
    return reports.return_correlation(enriched, _watchlist(spark, data_dir, REPORT_WATCHLIST))


def returns_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date x label daily-return cells of the core tickers."""
    enriched = _watchlist_enriched(spark, data_dir, REPORT_WATCHLIST)
    return reports.returns_pivot(enriched, _watchlist(spark, data_dir, REPORT_WATCHLIST))


def rebase_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes rebased to 100 at each ticker's first bar."""
    return reports.rebase_100(_clean(spark, data_dir))


def ticker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers with display labels."""
    return reports.ticker_labels(_clean(spark, data_dir))


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's last 180 days of clean bars."""
    return reports.trailing_window(_clean(spark, data_dir)).select(*BAR_COLUMNS)


def indicator_panel(spark: SparkSession, data_dir: str, ticker: str = PANEL_TICKER) -> DataFrame:
    """Chart data of one ticker's trailing close, averages, bands and RSI."""
    one = _clean(spark, data_dir).where(F.col("ticker") == F.lit(ticker))
    enriched = indicators.add_indicators(one)
    if enriched.isEmpty():
        raise FileNotFoundError(f"no clean bars for ticker {ticker!r}")
    return reports.indicator_panel(enriched)


# ---------------------------------------------------------------- sources


def ingest_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bar rows parsed from the landed CSV files."""
    return csv_source.ingest_landed_csv(tables.landed_csv(spark, data_dir))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines that cannot become bars, with the reason."""
    return csv_source.csv_quarantine(tables.landed_csv(spark, data_dir))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows and parsed CSV rows in one table."""
    feed = _feed(spark, data_dir)
    parsed = csv_source.ingest_landed_csv(tables.landed_csv(spark, data_dir))
    return selection.union_feeds(feed, parsed)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide download as one row per date and ticker column."""
    return wide.wide_to_long(tables.wide_download(spark, data_dir))


def fetch_wide_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long raw bars of the core watchlist from the wide download."""
    bars, _ = wide.fetch_wide_download(tables.wide_download(spark, data_dir), tables.universe(spark, data_dir), REPORT_WATCHLIST)
    return bars


def wide_download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and status per core ticker in the wide download."""
    _, coverage = wide.fetch_wide_download(
        tables.wide_download(spark, data_dir), tables.universe(spark, data_dir), REPORT_WATCHLIST, fail_if_empty=False
    )
    return coverage


# ---------------------------------------------------------------- price history and vendors


def repair_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with one-off price errors undone and prices before splits at today's level."""
    return price_history.repair_price_history(_clean(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, deepest fall and sensitivity to the benchmark index per ticker."""
    return price_history.risk_report(repair_price_history(spark, data_dir), PANEL_TICKER)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising, falling and overdone tickers per trading day, and an equal-weight index."""
    return price_history.market_breadth(repair_price_history(spark, data_dir), (PANEL_TICKER,))


def vendor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values on which two sources disagree about the same ticker and day."""
    return reconciliation.vendor_disagreements(union_feeds(spark, data_dir), tables.deliveries(spark, data_dir), landing_zone.landing_order())


# ---------------------------------------------------------------- store


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched bars by ticker and read them back."""
    return store.load_all(spark, _published(spark, data_dir, "publish_dataset"))


def publish_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched bars twice in append mode and read back the doubled rows."""
    path = scratch_path(spark, "publish_append")
    enriched = _enriched(spark, data_dir).select(*ENRICHED_COLUMNS).checkpoint()  # computed once for both
    store.publish_dataset(enriched, path, mode="append")
    store.publish_dataset(enriched, path, mode="append")
    return store.load_all(spark, path)


def publish_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stamped summary CSV beside the dataset and read it back."""
    path = scratch_path(spark, "summary")
    store.write_summary_csv(reports.ticker_summary(_enriched(spark, data_dir)), path, SUMMARY_STAMP)
    return store.read_summary_csv(spark, path)


# ---------------------------------------------------------------- jobs


def landing_zone_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset published from feed and CSV files together, with the delivery that supplied each bar."""
    dataset, quarantine = scratch_path(spark, "landing_zone"), scratch_path(spark, "quarantine")
    feed, lines = _feed(spark, data_dir), tables.landed_csv(spark, data_dir)
    return landing_zone.run_landing_zone(spark, feed, lines, tables.deliveries(spark, data_dir), dataset, quarantine)


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis run over a freshly published dataset, as one long table."""
    path = _published(spark, data_dir, "analysis_dataset")
    parts = analysis.run_analysis(spark, path, PANEL_TICKER, _watchlist(spark, data_dir, REPORT_WATCHLIST))
    return analysis.as_long_table(parts)


# ---------------------------------------------------------------- streams


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_table_stream(spark, tables.table_path(data_dir, "quote_feed"))


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw bars ingested by a checkpointed stream (run, then resumed)."""
    sink, ck = scratch_path(spark, "ingested"), scratch_path(spark, "ingest_checkpoint")
    for _ in range(2):
        feeds.streaming_ingest(_stream(spark, data_dir), sink, ck)
    return feeds.read_ingested(spark, sink)


def streaming_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-ticker delivery counts kept by a stream (run, then resumed)."""
    out, ck = scratch_path(spark, "coverage"), scratch_path(spark, "coverage_checkpoint")
    for _ in range(2):
        feeds.streaming_coverage(_stream(spark, data_dir), out, ck)
    return feeds.read_coverage(spark, out)


def streaming_latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest close per ticker kept by a stream (run, then resumed)."""
    out, ck = scratch_path(spark, "latest_close"), scratch_path(spark, "latest_close_checkpoint")
    for _ in range(2):
        feeds.streaming_latest_close(spark, _stream(spark, data_dir), tables.deliveries(spark, data_dir), out, ck)
    return feeds.read_latest_close(spark, out)


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published dataset kept current by a stream over the feed (run, then resumed)."""
    history, dataset, ck = (scratch_path(spark, n) for n in ("history", "dataset", "refresh_checkpoint"))
    for _ in range(2):
        feeds.refresh_on_arrival(
            spark,
            _stream(spark, data_dir),
            tables.deliveries(spark, data_dir),
            tables.universe(spark, data_dir),
            history,
            dataset,
            ck,
            AS_OF,
            PERIOD,
            FEED_WATCHLIST,
        )
    return store.load_all(spark, dataset)
