"""Prices made comparable over time, and what they say about single tickers and the whole market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.config import BAR_COLUMNS, JUMP_THRESHOLD, PRICE_COLUMNS
from candela.functions import running, safe_divide, ticker_window, whole_series
from candela.operators import indicators
from candela.operators.joins import join_small
from candela.operators.quality import jumped


def repair_price_history(bars: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Clean bars with errors that revert at once undone, and with earlier prices at the level after later splits.

    Bars with the same Close in a row are one run. A run that a jump starts and a jump back ends is a spike, and takes the Close
    before it. The run after a spike is never one itself. Any other jump between positive closes is a split, whose ratio is the
    nearest whole number or one over it; `split_factor` is the product of the later ones, by which all prices are multiplied.
    A jump into a ticker's last run may still revert, so it changes nothing. Bars without a Date are left out.
    """
    # Two orders are enough: forward in time, as after cleaning, then back. Every further one would hold the rows of a task once more.
    series = ticker_window()
    rows = bars.where(F.col("Date").isNotNull()).select(*BAR_COLUMNS, F.lag("Close").over(series).alias("_prev"))
    rows = rows.withColumns({"_starts": F.col("_prev").isNull() | (F.col("Close") != F.col("_prev")), "_jump": jumped(F.col("Close"), F.col("_prev"), threshold)})
    starts = F.when(F.col("_starts"), F.struct("_prev", "_jump"))
    rows = rows.withColumns({"_run": F.last(starts, ignorenulls=True).over(running()), "_number": F.count(starts).over(running())})

    # A run's first row tells whether the run before it reverts.
    rows = rows.withColumn("_before", F.lag("_run").over(series))
    back = F.abs(safe_divide(F.col("Close"), F.col("_before._prev")) - 1) <= threshold
    rows = rows.withColumn("_reverted", F.coalesce(F.col("_starts") & F.col("_jump") & F.col("_before._jump") & back, F.lit(False)))
    # Of runs in a row that revert, every second one is the way back from the spike before it.
    steady = F.max(F.when(F.col("_starts") & ~F.col("_reverted"), F.col("_number"))).over(running())
    rows = rows.withColumn("_after_spike", F.col("_reverted") & ((F.col("_number") - steady) % 2 == 1))

    backwards = Window.partitionBy("ticker").orderBy(F.desc("Date"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    next_run = F.last(F.when(F.col("_starts"), F.col("_after_spike")), ignorenulls=True).over(later)
    rows = rows.withColumn("is_spike", F.coalesce(next_run, F.lit(False)))
    rows = rows.withColumn("Close", F.when(F.col("is_spike"), F.col("_run._prev")).otherwise(F.col("Close")))
    rows = rows.withColumn("_prev", F.lead("Close").over(backwards))

    confirmed = F.coalesce(F.max(F.col("Close") != F.col("_prev")).over(later), F.lit(False))
    move = safe_divide(F.col("Close"), F.col("_prev"))
    ratio = F.when(move > 1, F.floor(move + 0.5)).otherwise(1 / F.floor(safe_divide(F.lit(1.0), move) + 0.5))
    split = jumped(F.col("Close"), F.col("_prev"), threshold) & (F.col("Close") > 0) & (F.col("_prev") > 0) & confirmed
    rows = rows.withColumn("_ratio", F.when(split, ratio))
    rows = rows.withColumn("split_factor", F.coalesce(F.product("_ratio").over(later), F.lit(1.0)))
    prices = {name: F.col(name) * F.col("split_factor") for name in PRICE_COLUMNS}
    return rows.withColumns(prices).select(*BAR_COLUMNS, "split_factor", "is_spike")


def first_of_day(bars: DataFrame) -> DataFrame:
    """The earliest bar of each ticker and calendar day; bars without a Date are left out."""
    dated = bars.where(F.col("Date").isNotNull())
    before = F.lag(F.to_date("Date")).over(ticker_window())
    return dated.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.to_date("Date"))).drop("_before")


def _daily_returns(repaired: DataFrame) -> DataFrame:
    """ticker, Date, day, Close and value, the return since the ticker's bar before; null without one or after a zero close."""
    value = safe_divide(F.col("Close"), F.lag("Close").over(ticker_window())) - 1
    return first_of_day(repaired).select("ticker", "Date", F.to_date("Date").alias("day"), "Close", value.alias("value"))


def risk_report(repaired: DataFrame, benchmark: str) -> DataFrame:
    """Per ticker: volatility of its daily returns, its deepest fall from a peak with the dates, and beta to the benchmark.

    The fall ends on its first lowest day; peak_date is the last day before at the peak, recovery_date the first day after that
    reaches it again, null if none has. A ticker that never fell has 0 and no dates. Volatility and beta need two returns.
    """
    returns = _daily_returns(repaired)
    # One row per trading day.
    index = _daily_returns(repaired.where(F.col("ticker") == benchmark)).select("day", F.col("value").alias("of_index"))
    rows = join_small(returns, index, "day", "left")

    rows = rows.withColumn("peak", F.max("Close").over(running()))
    fall = F.when(F.col("peak") > 0, F.struct((F.col("Close") / F.col("peak") - 1).alias("depth"), "day", "peak"))
    rows = rows.withColumn("fall", fall).withColumn("worst", F.min("fall").over(whole_series()))
    fell = F.col("worst.depth") < 0
    both = F.when(F.col("value").isNotNull(), F.col("of_index"))
    return rows.groupBy("ticker").agg(
        F.stddev_samp("value").alias("volatility"),
        F.coalesce(F.min("worst.depth"), F.lit(0.0)).alias("max_drawdown"),
        F.max(F.when(fell & (F.col("day") < F.col("worst.day")) & (F.col("Close") == F.col("worst.peak")), F.col("day"))).alias("peak_date"),
        F.min(F.when(fell, F.col("worst.day"))).alias("trough_date"),
        F.min(F.when(fell & (F.col("day") > F.col("worst.day")) & (F.col("Close") >= F.col("worst.peak")), F.col("day"))).alias("recovery_date"),
        safe_divide(F.covar_samp("value", "of_index"), F.var_samp(both)).alias("beta"),
    )


def market_breadth(repaired: DataFrame, indexes: tuple[str, ...]) -> DataFrame:
    """Per trading day: how many tickers rose, fell, trend upward or look overdone, and the level of an equal-weight index.

    Tickers in `indexes` and bars on weekends don't count. The index starts at 100 and moves by the mean return of the day.
    """
    counted = first_of_day(repaired.where(~F.col("ticker").isin(*indexes) & (F.weekday("Date") < 5)))
    change = F.col("daily_return")
    days = indicators.add_indicators(counted.select(*BAR_COLUMNS)).groupBy(F.to_date("Date").alias("day")).agg(
        F.count("*").alias("tickers"),
        F.count_if(change > 0).alias("rising"),
        F.count_if(change < 0).alias("falling"),
        F.count_if(change == 0).alias("unchanged"),
        F.count_if(F.col("sma_20") > F.col("sma_50")).alias("uptrend"),
        F.count_if("rsi_oversold").alias("oversold"),
        F.count_if("rsi_overbought").alias("overbought"),
        F.avg(change).alias("mean"),
    )
    # One row per trading day, however many tickers there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.lit(100.0) * F.product(1 + F.coalesce("mean", F.lit(0.0)) / 100).over(so_far)
    return days.withColumn("index_level", level).drop("mean")
