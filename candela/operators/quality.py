"""Cleaning: deduplicate, gap-fill, purge and check the typed bar feed.

Deduplication is an aggregation on (ticker, Date), not a window: Spark
combines copies inside each map task before the shuffle and spreads one
ticker's history over many reducers by date, so a ticker that is re-sent in
many files does not pile up in one task. Only the deduplicated series, at most
one row per trading timestamp, is then grouped by ticker for the windows.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from candela.config import BAR_COLUMNS, JUMP_THRESHOLD, PRICE_COLUMNS
from candela.functions import running, ticker_window, whole_series
from candela.operators.selection import adjust_prices, coerce_types, drop_empty_bars, validate_columns


def delivery_order(landed: str = "landed_at", seq: str = "seq") -> Column:
    """A number that grows with landing time, then arrival number; a NULL landing time is oldest.

    Being a number and not a struct, it lets Spark pick winners with a hash aggregate.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col(landed).cast("timestamp_ntz"))
    oldest = F.lit(-(2**62)).cast("decimal(19,0)")
    step = F.lit(decimal.Decimal(10**18))
    return (F.coalesce(micros.cast("decimal(19,0)"), oldest) * step + F.col(seq)).cast("decimal(38,0)")


def dedup_first(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """Keep the first-arrived row per (ticker, Date), even when it has missing prices.

    `order_col` is the arrival number; the smallest wins. A ticker's rows with
    a NULL Date form one group. Without an arrival column the row with the
    smallest values wins, which is still deterministic.
    """
    payload = [c for c in df.columns if c not in ("ticker", "Date")]
    if order_col in df.columns:
        # One min_by per column, all keyed on the unique arrival number, picks
        # one whole row. Numeric buffers keep this a hash aggregate with a
        # map-side partial step.
        aggs = [F.min(order_col).alias(order_col)] + [
            F.min_by(F.col(c), F.col(order_col)).alias(c) for c in payload if c != order_col
        ]
        kept = df.groupBy("ticker", "Date").agg(*aggs)
        return kept.select("Date", *payload, "ticker")
    packed = F.struct(*[F.col(c) for c in payload])
    kept = df.groupBy("ticker", "Date").agg(F.min(packed).alias("_w"))
    return kept.select("Date", *[F.col(f"_w.{c}").alias(c) for c in payload], "ticker")


def dedup_newest(df: DataFrame, landed_col: str = "landed_at", seq_col: str = "seq") -> DataFrame:
    """Keep the row of the newest delivery per (ticker, Date).

    Newest means the latest landing time, a NULL landing time counting as
    oldest, ties broken by the larger arrival number. The winner's values
    count even where they are NULL.
    """
    payload = [c for c in df.columns if c not in ("ticker", "Date")]
    order = delivery_order(landed_col, seq_col)
    kept = df.withColumn("_order", order).groupBy("ticker", "Date").agg(*[F.max_by(F.col(c), F.col("_order")).alias(c) for c in payload])
    return kept.select("Date", *payload, "ticker")


def fill_prices(df: DataFrame) -> DataFrame:
    """Fill missing prices per ticker, column by column, in date order.

    A NULL takes the nearest earlier value; leading NULLs take the nearest
    later one. No gap limit, no new rows, Volume untouched. The backward fill
    uses the whole-series frame, which Spark evaluates once per ticker rather
    than once per row.
    """
    fills = {
        c: F.coalesce(
            F.last(F.col(c), ignorenulls=True).over(running()),
            F.first(F.col(c), ignorenulls=True).over(whole_series()),
        )
        for c in PRICE_COLUMNS
    }
    return df.withColumns(fills)


def drop_unfillable(df: DataFrame) -> DataFrame:
    """Drop rows still missing any price; a ticker lacking a column everywhere disappears."""
    cond = F.lit(True)
    for c in PRICE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def flag_jumps(df: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Add `is_jump`: |Close / previous Close - 1| > threshold, strictly.

    False on a ticker's first row. After a zero close any non-zero close is a
    jump. Nothing is removed: a jump may be a real split.
    """
    return df.withColumn("is_jump", jumped(F.col("Close"), F.lag("Close").over(ticker_window()), threshold))


def jumped(close: F.Column, prev: F.Column, threshold: float = JUMP_THRESHOLD) -> F.Column:
    """True when `close` moved from `prev` by more than `threshold` (relative), strictly.

    False when either side is NULL; from a zero `prev` any non-zero close is a jump.
    """
    move = (
        F.when(prev.isNull(), F.lit(False))
        .when(prev == 0, close != 0)
        .otherwise(F.abs(close / prev - 1) > F.lit(threshold))
    )
    return F.coalesce(move, F.lit(False))


def sort_bars(df: DataFrame) -> DataFrame:
    """Order by ticker (binary, i.e. code point order) and Date, NULL dates last."""
    return df.orderBy(F.col("ticker").asc(), F.col("Date").asc_nulls_last())


def prepare_raw(raw: DataFrame, adjust: bool = False) -> DataFrame:
    """Validate, drop blank rows and rows without ticker, type and optionally adjust.

    Carries `seq` (arrival order) and, when present, the delivery columns used
    by the newest-delivery rule.
    """
    keep = tuple(c for c in ("seq", "delivery_id", "landed_at", "adj_close") if c in raw.columns)
    rows = validate_columns(raw, keep=keep)
    rows = drop_empty_bars(rows).where(F.col("ticker").isNotNull())
    rows = coerce_types(rows)
    if adjust:
        rows = adjust_prices(rows)
    return rows


def clean(
    raw: DataFrame,
    adjust: bool = False,
    newest_delivery: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Validate, type, deduplicate, gap-fill and purge raw bars.

    Returns one row per (ticker, Date) with the seven bar columns. Close jumps
    are detected on the way; pass an `Observation` to receive their count (and
    the row count) when the result is computed, without an extra job.
    `newest_delivery` swaps the first-arrival rule for the newest-delivery rule
    used by incremental stores; it needs a `landed_at` column.
    """
    rows = prepare_raw(raw, adjust=adjust)
    if newest_delivery:
        winners = dedup_newest(rows.select("seq", "landed_at", *BAR_COLUMNS))
    else:
        winners = dedup_first(rows.select("seq", *BAR_COLUMNS))
    bars = drop_unfillable(fill_prices(winners.select(*BAR_COLUMNS)))
    if observation is not None:
        bars = flag_jumps(bars)
        bars = bars.observe(
            observation,
            F.count(F.lit(1)).alias("rows_out"),
            F.count_if(F.col("is_jump")).alias("jumps"),
        ).drop("is_jump")
    return bars.select(*BAR_COLUMNS)
