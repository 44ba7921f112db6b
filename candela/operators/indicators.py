"""Technical indicators and signals over clean bars.

Every column is computed per ticker over rows in date order (NULL dates
last) with trailing row frames that accept partial windows. Rounded values
feed the later steps exactly as the published columns show them: bands feed
bb_pct, rounded returns compound into the cumulative return, the rounded mean
volume divides the volume, and the signals read rounded averages and RSI.

All window expressions share one partitioning and ordering, so the whole
enrichment is one exchange and one sort, followed by a few stacked Window
operators that stream over the same sorted partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.config import (
    BAR_COLUMNS,
    BOLLINGER_WIDTH,
    BOLLINGER_WINDOW,
    ENRICHED_COLUMNS,
    RSI_OVERBOUGHT,
    RSI_OVERSOLD,
    RSI_WINDOW,
    SMA_LONG,
    SMA_SHORT,
    VOLUME_WINDOW,
    indicator_columns,
)
from candela.functions import last_rows, round_half_even, running, safe_divide, ticker_window
from candela.operators.quality import fill_prices


def _sma(n: int):
    return round_half_even(F.avg("Close").over(last_rows(n)), 4)


def sma(df: DataFrame, short: int = SMA_SHORT, long: int = SMA_LONG) -> DataFrame:
    """sma_{short} and sma_{long}: mean Close over the last n rows, 4 decimals."""
    return df.withColumns({f"sma_{short}": _sma(short), f"sma_{long}": _sma(long)})


def rsi(df: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """rsi_{window}: 100 - 100 / (1 + gain / loss), 2 decimals.

    gain and loss are simple means of the up and down moves among the
    non-NULL differences in the last `window` rows. NULL when loss is 0, so a
    steady rise has no RSI and a steady fall has 0.
    """
    w = ticker_window()
    delta = F.col("Close") - F.lag("Close").over(w)
    out = df.withColumn("_delta", delta)
    up = F.when(F.col("_delta") > 0, F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0))
    down = F.when(F.col("_delta") < 0, -F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0))
    out = out.withColumns({"_gain": F.avg(up).over(last_rows(window)), "_loss": F.avg(down).over(last_rows(window))})
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_divide(F.col("_gain"), F.col("_loss")))
    return out.withColumn(f"rsi_{window}", round_half_even(value, 2)).drop("_delta", "_gain", "_loss")


def bollinger_bands(df: DataFrame, window: int = BOLLINGER_WINDOW, width: float = BOLLINGER_WIDTH) -> DataFrame:
    """bb_upper, bb_mid, bb_lower: mean ± width sample deviations, 4 decimals.

    Rounded from unrounded inputs; the outer bands are NULL on a ticker's
    first row, where the sample deviation is undefined.
    """
    frame = last_rows(window)
    out = df.withColumns({"_bb_m": F.avg("Close").over(frame), "_bb_s": F.stddev_samp("Close").over(frame)})
    return out.withColumns(
        {
            "bb_upper": round_half_even(F.col("_bb_m") + F.lit(width) * F.col("_bb_s"), 4),
            "bb_mid": round_half_even(F.col("_bb_m"), 4),
            "bb_lower": round_half_even(F.col("_bb_m") - F.lit(width) * F.col("_bb_s"), 4),
        }
    ).drop("_bb_m", "_bb_s")


def bollinger_pct(df: DataFrame) -> DataFrame:
    """bb_pct: where Close sits between the rounded bands, 4 decimals, not clamped."""
    value = safe_divide(F.col("Close") - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower"))
    return df.withColumn("bb_pct", round_half_even(value, 4))


def daily_return(df: DataFrame) -> DataFrame:
    """daily_return: (Close / previous Close - 1) * 100, 4 decimals; NULL on row 1 or after a zero close."""
    prev = F.lag("Close").over(ticker_window())
    value = (safe_divide(F.col("Close"), prev) - F.lit(1.0)) * F.lit(100.0)
    return df.withColumn("daily_return", round_half_even(value, 4))


def cumulative_return(df: DataFrame) -> DataFrame:
    """cumulative_return: compounded rounded daily returns, in percent, 4 decimals.

    `product` skips NULLs and handles zero and negative factors exactly, which
    exp(sum(log)) would not. NULL wherever the daily return is NULL.
    """
    growth = F.product(F.lit(1.0) + F.col("daily_return") / F.lit(100.0)).over(running())
    value = round_half_even((growth - F.lit(1.0)) * F.lit(100.0), 4)
    return df.withColumn("cumulative_return", F.when(F.col("daily_return").isNotNull(), value))


def volume_sma(df: DataFrame, window: int = VOLUME_WINDOW) -> DataFrame:
    """volume_sma_20: mean Volume over the last rows, rounded half to even to an integer."""
    return df.withColumn("volume_sma_20", F.rint(F.avg("Volume").over(last_rows(window))).cast("bigint"))


def volume_ratio(df: DataFrame) -> DataFrame:
    """volume_ratio: Volume over the rounded mean volume, 3 decimals; NULL when that mean is 0."""
    value = safe_divide(F.col("Volume").cast("double"), F.col("volume_sma_20").cast("double"))
    return df.withColumn("volume_ratio", round_half_even(value, 3))


def crosses(df: DataFrame, short: int = SMA_SHORT, long: int = SMA_LONG) -> DataFrame:
    """golden_cross and death_cross on the rounded averages; false on a ticker's first row.

    Warm-up rows are not masked: both averages are equal until the short
    window fills, so the first separation can fire a cross.
    """
    w = ticker_window()
    s, l = F.col(f"sma_{short}"), F.col(f"sma_{long}")
    ps, pl = F.lag(f"sma_{short}").over(w), F.lag(f"sma_{long}").over(w)
    return df.withColumns(
        {
            "golden_cross": F.coalesce((s > l) & (ps <= pl), F.lit(False)),
            "death_cross": F.coalesce((s < l) & (ps >= pl), F.lit(False)),
        }
    )


def rsi_flags(df: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """rsi_oversold (< 30) and rsi_overbought (> 70), strict, on the rounded RSI; never NULL."""
    r = F.col(f"rsi_{window}")
    return df.withColumns(
        {
            "rsi_oversold": F.coalesce(r < F.lit(RSI_OVERSOLD), F.lit(False)),
            "rsi_overbought": F.coalesce(r > F.lit(RSI_OVERBOUGHT), F.lit(False)),
        }
    )


def continue_indicators(published: DataFrame, later: DataFrame) -> DataFrame:
    """The published columns of `later`, clean or unfilled bars that follow all published bars of their tickers.

    The windows go on from each ticker's last published rows, and the cumulative return from the product of its published
    daily returns, so no earlier bar is computed again. Missing prices are filled from the bar before. Equal to
    `add_indicators` over the whole history, but for the order in which the product is rounded.
    """
    longest = max(SMA_LONG, SMA_SHORT, RSI_WINDOW + 1, BOLLINGER_WINDOW, VOLUME_WINDOW)
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("Date"))
    last = published.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= longest)
    growth = published.groupBy("ticker").agg(F.product(F.lit(1.0) + F.col("daily_return") / F.lit(100.0)).alias("_factor"))
    # The last published row carries the growth so far, earlier ones none.
    carried = last.join(growth, "ticker", "left").withColumn("_factor", F.when(F.col("_back") == 1, F.coalesce("_factor", F.lit(1.0))))
    bars = carried.select(*BAR_COLUMNS, "_factor", F.lit(False).alias("_later")).unionByName(
        later.select(*BAR_COLUMNS, F.lit(None).cast("double").alias("_factor"), F.lit(True).alias("_later"))
    )
    found = add_indicators(fill_prices(bars))
    factor = F.when(F.col("_later"), F.lit(1.0) + F.col("daily_return") / F.lit(100.0)).otherwise(F.col("_factor"))
    total = round_half_even((F.product(factor).over(running()) - F.lit(1.0)) * F.lit(100.0), 4)
    found = found.withColumn("cumulative_return", F.when(F.col("daily_return").isNotNull(), total))
    return found.where("_later").select(*ENRICHED_COLUMNS)


def add_indicators(
    df: DataFrame,
    sma_short: int = SMA_SHORT,
    sma_long: int = SMA_LONG,
    rsi_window: int = RSI_WINDOW,
    bb_window: int = BOLLINGER_WINDOW,
    bb_width: float = BOLLINGER_WIDTH,
    volume_window: int = VOLUME_WINDOW,
) -> DataFrame:
    """Append the fifteen indicator and signal columns to clean bars.

    Keeps every row and the input columns unchanged. One ticker's rows never
    affect another's. Independent window expressions are grouped into one
    projection per layer so they share Window operators.
    """
    w = ticker_window()
    base = df.columns
    s_name, l_name, r_name = f"sma_{sma_short}", f"sma_{sma_long}", f"rsi_{rsi_window}"

    # Layer 1: everything that reads only the bars.
    out = df.withColumns(
        {
            s_name: _sma(sma_short),
            l_name: _sma(sma_long),
            "_prev_close": F.lag("Close").over(w),
            "_bb_m": F.avg("Close").over(last_rows(bb_window)),
            "_bb_s": F.stddev_samp("Close").over(last_rows(bb_window)),
            "_vol_m": F.avg("Volume").over(last_rows(volume_window)),
        }
    )
    # Layer 2: row-wise values from layer 1 plus the previous averages.
    out = out.withColumns(
        {
            "_delta": F.col("Close") - F.col("_prev_close"),
            "bb_upper": round_half_even(F.col("_bb_m") + F.lit(bb_width) * F.col("_bb_s"), 4),
            "bb_mid": round_half_even(F.col("_bb_m"), 4),
            "bb_lower": round_half_even(F.col("_bb_m") - F.lit(bb_width) * F.col("_bb_s"), 4),
            "daily_return": round_half_even(
                (safe_divide(F.col("Close"), F.col("_prev_close")) - F.lit(1.0)) * F.lit(100.0), 4
            ),
            "volume_sma_20": F.rint(F.col("_vol_m")).cast("bigint"),
            "_prev_s": F.lag(s_name).over(w),
            "_prev_l": F.lag(l_name).over(w),
        }
    )
    # Layer 3: windows over layer-2 values.
    up = F.when(F.col("_delta") > 0, F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0))
    down = F.when(F.col("_delta") < 0, -F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0))
    growth = F.product(F.lit(1.0) + F.col("daily_return") / F.lit(100.0)).over(running())
    out = out.withColumns(
        {
            "_gain": F.avg(up).over(last_rows(rsi_window)),
            "_loss": F.avg(down).over(last_rows(rsi_window)),
            "_growth": growth,
        }
    )
    # Layer 4: row-wise results.
    rsi_value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_divide(F.col("_gain"), F.col("_loss")))
    s, l = F.col(s_name), F.col(l_name)
    out = out.withColumns(
        {
            r_name: round_half_even(rsi_value, 2),
            "bb_pct": round_half_even(
                safe_divide(F.col("Close") - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower")), 4
            ),
            "cumulative_return": F.when(
                F.col("daily_return").isNotNull(),
                round_half_even((F.col("_growth") - F.lit(1.0)) * F.lit(100.0), 4),
            ),
            "volume_ratio": round_half_even(
                safe_divide(F.col("Volume").cast("double"), F.col("volume_sma_20").cast("double")), 3
            ),
            "golden_cross": F.coalesce((s > l) & (F.col("_prev_s") <= F.col("_prev_l")), F.lit(False)),
            "death_cross": F.coalesce((s < l) & (F.col("_prev_s") >= F.col("_prev_l")), F.lit(False)),
        }
    )
    r = F.col(r_name)
    out = out.withColumns(
        {
            "rsi_oversold": F.coalesce(r < F.lit(RSI_OVERSOLD), F.lit(False)),
            "rsi_overbought": F.coalesce(r > F.lit(RSI_OVERBOUGHT), F.lit(False)),
        }
    )
    return out.select(*base, *indicator_columns(sma_short, sma_long, rsi_window))
