"""Checks and roll-ups of clean bars by calendar day and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.config import BAR_COLUMNS, PRICE_COLUMNS
from candela.functions import ticker_window
from candela.operators.joins import join_small


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and week from Monday to Sunday, dated that Monday.

    Of several bars on one calendar day only the earliest counts, so a day that one vendor
    stamps at another hour is not added twice. Bars without a date are ignored.
    """
    day = F.to_date("Date")
    values = [c for c in BAR_COLUMNS if c not in ("Date", "ticker")]
    days = bars.where("Date is not null").groupBy("ticker", day.alias("day")).agg(*(F.min_by(c, "Date").alias(c) for c in values))
    monday = F.date_sub(F.next_day("day", "Mon"), 7).cast("timestamp_ntz")
    weeks = days.groupBy("ticker", monday.alias("Date")).agg(
        F.min_by("Open", "day").alias("Open"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
        F.max_by("Close", "day").alias("Close"),
        F.sum("Volume").alias("Volume"),
    )
    return weeks.select(*BAR_COLUMNS)


def rule_violations(bars: DataFrame) -> DataFrame:
    """One row per bar and rule of a sound market bar that it breaks: ticker, Date, rule. Sound bars give none."""
    same_day = Window.partitionBy("ticker", F.to_date("Date"))
    rules = {
        "high_below_low": F.col("High") < F.col("Low"),
        "open_outside_range": (F.col("Open") < F.col("Low")) | (F.col("Open") > F.col("High")),
        "close_outside_range": (F.col("Close") < F.col("Low")) | (F.col("Close") > F.col("High")),
        "price_not_positive": F.least(*PRICE_COLUMNS) <= 0,
        "negative_volume": F.col("Volume") < 0,
        "no_date": F.col("Date").isNull(),
        "weekend": F.weekday("Date") >= 5,
        "repeated_day": F.col("Date").isNotNull() & (F.col("on_day") > 1),
    }
    broken = F.array_compact(F.array(*(F.when(broke, F.lit(name)) for name, broke in rules.items())))
    return bars.withColumn("on_day", F.count("*").over(same_day)).select("ticker", "Date", F.explode(broken).alias("rule"))


def missing_ranges(bars: DataFrame) -> DataFrame:
    """The trading days between a ticker's first and last bar on which it has none, as date ranges.

    Trading days are the days from Monday to Friday on which any ticker has a bar. Missing days that follow
    each other in that calendar form one range, whatever weekends, holidays or weekend bars lie between.
    """
    held = bars.where("Date is not null").select("ticker", F.to_date("Date").alias("day")).distinct()
    # The calendar has one row per day, however many tickers there are.
    trading = F.when(F.weekday("day") < 5, F.col("day"))
    earlier, later = (
        Window.orderBy("day").rowsBetween(*ends) for ends in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
    )
    calendar = held.select("day").distinct().select(
        "day",
        F.count(trading).over(earlier).alias("days_before"),
        F.max(trading).over(earlier).alias("day_before"),
        F.min(trading).over(later).alias("day_after"),
    )
    whole = Window.partitionBy("ticker")
    ends = held.withColumns({"first": F.min("day").over(whole), "last": F.max("day").over(whole)})
    # Weekend bars matter only where they begin or end a ticker's history.
    kept = join_small(ends.where("weekday(day) < 5 or day in (first, last)"), calendar, "day")
    order = ticker_window(order="day")
    through = F.col("days_before") + F.when(F.weekday("day") < 5, 1).otherwise(0)
    gaps = kept.select(
        "ticker",
        F.lag("day_after").over(order).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("days_before") - F.lag(through).over(order)).alias("missing_days"),
    )
    return gaps.where("missing_days > 0")
