"""Audit tables: what ingestion and cleaning saw and did, as data instead of log lines.

Each audit is an aggregation keyed by ticker, bar or delivery, so the heavy
input is combined map-side before any shuffle; joins only meet tables that
are already one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import BAR_COLUMNS, JUMP_THRESHOLD, PRICE_COLUMNS
from candela.functions import DECIMAL_PATTERN, INTEGER_PATTERN, is_blank_bar, ntz, ticker_window
from candela.operators import quality
from candela.operators.joins import join_small
from candela.operators.quality import delivery_order
from candela.operators.selection import coerce_types, select_universe

STATUS_OK, STATUS_EMPTY, STATUS_MISSING = "ok", "empty", "missing"


def _blank() -> F.Column:
    return is_blank_bar(F.col("Open"), F.col("High"), F.col("Low"), F.col("Close"), F.col("Volume"))


def requested_tickers(universe: DataFrame, watchlist: str | None) -> DataFrame:
    """Distinct tickers a watchlist requests, exact text."""
    req = universe if watchlist is None else universe.where(F.col("watchlist") == F.lit(watchlist))
    return req.where(F.col("ticker").isNotNull()).select("ticker").distinct()


def ingest_coverage(feed: DataFrame, universe: DataFrame, watchlist: str | None = "broad", fail_if_none: bool = True) -> DataFrame:
    """Rows delivered per requested ticker and a status: ok, empty (only blank rows) or missing.

    Raises ValueError when no requested ticker is ok, like a download that
    returned nothing usable.
    """
    counts = (
        feed.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count_if(~_blank()).alias("rows"), F.count(F.lit(1)).alias("_all"))
    )
    req = requested_tickers(universe, watchlist)
    cov = req.join(counts, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("rows") > 0, F.lit(STATUS_OK))
        .when(F.col("_all") > 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_MISSING))
        .alias("status"),
    )
    if fail_if_none and cov.where(F.col("status") == STATUS_OK).isEmpty():
        raise ValueError("no requested ticker delivered any usable rows")
    return cov


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Per-ticker and total counts of what cleaning did.

    rows_in (non-blank rows with a ticker), duplicates_removed, unfilled_cells
    (price cells still NULL after filling), jumps (close moves over 50%) and
    rows_out. The total row has a NULL ticker.

    One pass: the deduplicating aggregate also counts the copies of each bar,
    and one window pass over the filled series gives the rest. Filling leaves
    a price NULL only when its column is NULL in every row of the ticker, so a
    ticker is either kept whole or purged whole, and the previous filled row
    is also the previous clean bar.
    """
    rows = quality.prepare_raw(raw).select("seq", *BAR_COLUMNS)
    payload = [c for c in rows.columns if c not in ("ticker", "Date", "seq")]
    winners = rows.groupBy("ticker", "Date").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.min_by(F.col(c), F.col("seq")).alias(c) for c in payload]
    )
    filled = quality.fill_prices(winners)
    complete = F.lit(True)
    for c in PRICE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    null_cells = sum((F.col(c).isNull().cast("int") for c in PRICE_COLUMNS), F.lit(0))
    flagged = quality.flag_jumps(filled).withColumns({"_complete": complete, "_null_cells": null_cells})
    per_ticker = flagged.groupBy("ticker").agg(
        F.sum("_copies").cast("bigint").alias("rows_in"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicates_removed"),
        F.sum("_null_cells").cast("bigint").alias("unfilled_cells"),
        F.count_if(F.col("_complete") & F.col("is_jump")).cast("bigint").alias("jumps"),
        F.count_if(F.col("_complete")).cast("bigint").alias("rows_out"),
    )
    counts = ["rows_in", "duplicates_removed", "unfilled_cells", "jumps", "rows_out"]
    return per_ticker.rollup("ticker").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def jump_audit(bars: DataFrame) -> DataFrame:
    """Each detected close jump with the previous close and the relative move (unrounded)."""
    prev = F.lag("Close").over(ticker_window())
    flagged = quality.flag_jumps(bars).withColumn("prev_close", prev)
    return flagged.where(F.col("is_jump")).select(
        "ticker", "Date", "prev_close", "Close", (F.try_divide(F.col("Close"), F.col("prev_close")) - 1).alias("move")
    )


JUMP_SPIKE, JUMP_REVERSAL, JUMP_PERSISTENT, JUMP_UNCONFIRMED = "spike", "reversal", "persistent", "unconfirmed"


def jump_causes(bars: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Each close jump with the likely cause: a one-bar spike or a persistent move.

    Cleaning keeps jumps because they may be real (a split moves the price to a
    new level for good) or a bad print (one bar off, the next back at the old
    level). For each jump, with the same test as `flag_jumps`:

    - `reversal`: the jump that ends a spike, i.e. the previous bar jumped and
      this close is back within the threshold of the close before that;
    - `spike`: the next close is back within the threshold of the close before
      the jump;
    - `unconfirmed`: the jump is the ticker's last bar, so nothing follows yet;
    - `persistent`: otherwise; the new level holds on the next bar.

    `reversal` is tested first, so an alternating series reads spike, reversal,
    spike, reversal. One window pass per ticker over the clean bars, with the
    previous two and the next close.
    """
    w = ticker_window()
    prev, prev2, nxt = F.lag("Close").over(w), F.lag("Close", 2).over(w), F.lead("Close").over(w)
    rows = bars.select("ticker", "Date", "Close", prev.alias("prev_close"), prev2.alias("_prev2"), nxt.alias("next_close"))
    close, p1, p2, n1 = F.col("Close"), F.col("prev_close"), F.col("_prev2"), F.col("next_close")
    ends_spike = quality.jumped(p1, p2, threshold) & p2.isNotNull() & ~quality.jumped(close, p2, threshold)
    cause = (
        F.when(ends_spike, F.lit(JUMP_REVERSAL))
        .when(n1.isNull(), F.lit(JUMP_UNCONFIRMED))
        .when(~quality.jumped(n1, p1, threshold), F.lit(JUMP_SPIKE))
        .otherwise(F.lit(JUMP_PERSISTENT))
    )
    return rows.where(quality.jumped(close, p1, threshold)).select(
        "ticker",
        "Date",
        "prev_close",
        "Close",
        "next_close",
        (F.try_divide(close, p1) - 1).alias("move"),
        cause.alias("cause"),
    )


STALE, NO_BARS = "stale", "no_bars"


def stale_tickers(
    feed: DataFrame,
    universe: DataFrame,
    as_of,
    max_age_days: int = 7,
    watchlist: str | None = "broad",
) -> DataFrame:
    """Requested tickers whose newest clean bar is more than `max_age_days` old at `as_of`.

    Catches feeds that silently stopped. `days_behind` counts calendar days
    from the newest clean bar at or before `as_of` to `as_of`; a requested
    ticker with no clean bar by then is listed with status `no_bars`.

    A ticker's deduplicated bars all survive cleaning exactly when each price
    column has at least one value among them (filling runs both ways), and
    none survive otherwise. So this needs no fill windows: one aggregation by
    (ticker, Date) keeps the first arrival, and one by ticker takes the newest
    date and whether each price column has a value. Both combine map-side.
    """
    rows = quality.prepare_raw(select_universe(feed, universe, watchlist))
    winners = quality.dedup_first(rows.select("seq", *BAR_COLUMNS))
    cutoff = ntz(as_of)
    per_ticker = winners.groupBy("ticker").agg(
        F.max(F.when(F.col("Date") <= cutoff, F.col("Date"))).alias("_newest"),
        *[F.count(c).alias(f"_has_{c}") for c in PRICE_COLUMNS],
    )
    complete = F.lit(True)
    for c in PRICE_COLUMNS:
        complete = complete & (F.col(f"_has_{c}") > 0)
    per_ticker = per_ticker.select("ticker", F.when(complete, F.col("_newest")).alias("last_date"))
    days = F.datediff(F.to_date(cutoff), F.to_date(F.col("last_date")))
    out = requested_tickers(universe, watchlist).join(per_ticker, "ticker", "left")
    out = out.select("ticker", "last_date", days.alias("days_behind"))
    return out.where(F.col("last_date").isNull() | (F.col("days_behind") > max_age_days)).select(
        "ticker",
        "last_date",
        "days_behind",
        F.when(F.col("last_date").isNull(), F.lit(NO_BARS)).otherwise(F.lit(STALE)).alias("status"),
    )


def conflicting_redeliveries(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bars delivered more than once with differing values.

    For each (ticker, Date) with copies that do not all agree on the five
    typed fields (NULL equals NULL): the number of copies, the close cleaning
    keeps (first arrival) and the close of the newest delivery, and the number
    of distinct non-NULL closes. Copies agree on a field when its smallest and
    largest value are equal and it is missing in all copies or in none.
    """
    rows = feed.where(F.col("ticker").isNotNull() & F.col("Date").isNotNull()).where(~_blank())
    rows = coerce_types(rows.select("seq", "delivery_id", *BAR_COLUMNS))
    landed = deliveries.select("delivery_id", "landed_at")
    rows = join_small(rows, landed, "delivery_id", "left")
    fields = ("Open", "High", "Low", "Close", "Volume")
    per_bar = rows.withColumn("_order", delivery_order()).groupBy("ticker", "Date").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.min(c).alias(f"_lo_{c}") for c in fields],
        *[F.max(c).alias(f"_hi_{c}") for c in fields],
        *[F.count(c).alias(f"_n_{c}") for c in fields],
        F.min_by(F.col("Close"), F.col("seq")).alias("first_close"),
        F.max_by(F.col("Close"), F.col("_order")).alias("newest_close"),
        F.count_distinct(F.col("Close")).alias("distinct_closes"),
    )
    differs = F.lit(False)
    for c in fields:
        differs = differs | ~F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")) | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies")))
    conflicting = per_bar.where((F.col("copies") >= 2) & differs)
    return conflicting.select(
        "ticker", "Date", F.col("copies").cast("bigint").alias("copies"), "first_close", "newest_close",
        F.col("distinct_closes").cast("bigint").alias("distinct_closes"),
    )


def coercion_audit(feed: DataFrame) -> DataFrame:
    """Every raw cell that typing changes, one row per (seq, column).

    Open text that is not a decimal number becomes NULL; NaN prices become
    NULL; Volume that is not an integer is truncated when it is a decimal
    number and zero otherwise (NULL included).
    """
    rows = feed.where(~_blank())
    cells = [
        F.struct(
            F.lit("Open").alias("column"),
            F.col("Open").alias("raw"),
            F.when(F.col("Open").isNotNull() & ~F.col("Open").rlike(DECIMAL_PATTERN), F.lit("null")).alias("outcome"),
        )
    ]
    for c in ("High", "Low", "Close"):
        cells.append(
            F.struct(
                F.lit(c).alias("column"),
                F.when(F.isnan(F.col(c)), F.lit("NaN")).when(F.col(c).isNotNull(), F.col(c).cast("string")).alias("raw"),
                F.when(F.isnan(F.col(c)), F.lit("null")).alias("outcome"),
            )
        )
    vol = F.col("Volume")
    cells.append(
        F.struct(
            F.lit("Volume").alias("column"),
            vol.alias("raw"),
            F.when(vol.isNotNull() & vol.rlike(INTEGER_PATTERN), F.lit(None).cast("string"))
            .when(vol.isNotNull() & vol.rlike(DECIMAL_PATTERN), F.lit("truncated"))
            .otherwise(F.lit("zero"))
            .alias("outcome"),
        )
    )
    long = rows.select("seq", "ticker", F.inline(F.array(*cells)))
    return long.where(F.col("outcome").isNotNull()).select("seq", "ticker", "column", "raw", "outcome")


def late_arrivals(feed: DataFrame, deliveries: DataFrame, days: int = 7) -> DataFrame:
    """Bars whose first delivery landed more than `days` x 24 hours after the trading day."""
    rows = feed.where(F.col("ticker").isNotNull() & F.col("Date").isNotNull()).where(~_blank())
    first = rows.groupBy("ticker", "Date").agg(F.min_by(F.col("delivery_id"), F.col("seq")).alias("delivery_id"))
    landed = deliveries.select("delivery_id", F.col("landed_at").alias("first_landed"))
    first = join_small(first, landed, "delivery_id", "left")
    late = first.where(F.col("first_landed") > F.col("Date") + F.make_dt_interval(F.lit(days)))
    micros = F.timestamp_diff("MICROSECOND", F.col("Date"), F.col("first_landed"))
    return late.select(
        "ticker", "Date", "first_landed", F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("delay_days")
    )


def delivery_profile(deliveries: DataFrame, feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: rows, blank rows, tickers, date range and CSV lines; zeros where it had none."""
    per_feed = feed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_blank()).alias("blank_rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("Date").alias("min_date"),
        F.max("Date").alias("max_date"),
    )
    per_csv = lines.select("delivery_id", "line_no").distinct().groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("csv_lines")
    )
    out = deliveries.select("delivery_id", "source", "landed_at").join(per_feed, "delivery_id", "left")
    out = out.join(per_csv, "delivery_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "delivery_id",
        "source",
        "landed_at",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("blank_rows").cast("bigint"), zero).alias("blank_rows"),
        F.coalesce(F.col("tickers").cast("bigint"), zero).alias("tickers"),
        "min_date",
        "max_date",
        F.coalesce(F.col("csv_lines").cast("bigint"), zero).alias("csv_lines"),
    )


def unfillable_tickers(deduped: DataFrame) -> DataFrame:
    """Tickers cleaning removes entirely, with the price columns missing in all their rows.

    After filling, a row can only still miss a price whose column is NULL in
    every row of its ticker, so these tickers are exactly those with such a
    column; no window is needed.
    """
    per = deduped.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"_n_{c}") for c in PRICE_COLUMNS]
    )
    missing = F.concat_ws(",", *[F.when(F.col(f"_n_{c}") == 0, F.lit(c)) for c in PRICE_COLUMNS])
    return per.select("ticker", F.col("rows").cast("bigint").alias("rows"), missing.alias("missing")).where(
        F.col("missing") != ""
    )
