"""Whether signals paid off: returns in the bars after each signal, beside those after any bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import SIGNAL_COLUMNS
from candela.functions import safe_divide, ticker_window
from candela.session import checkpoint_root

HORIZONS = (5, 20)
ANY_BAR = "any_bar"
# Parts into which a range of values is cut while a median is sought.
BINS = 1024


def forward_returns(enriched: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """signal, horizon and value: the percent return of each bar with the signal over the next rows of its ticker.

    Every bar also counts for `any_bar`. Bars without a date, without a row so far ahead or with a zero close give none.
    """
    close = F.col("Close")
    ahead = [F.struct(F.lit(h).alias("horizon"), ((safe_divide(F.lead("Close", h).over(ticker_window()), close) - 1) * 100).alias("value")) for h in horizons]
    bars = enriched.where(F.col("Date").isNotNull()).select(*SIGNAL_COLUMNS, F.array(*ahead).alias("ahead"))
    fired = F.array(F.lit(ANY_BAR), *(F.when(F.col(name), F.lit(name)) for name in SIGNAL_COLUMNS))
    returns = bars.select(F.explode(F.array_compact(fired)).alias("signal"), "ahead")
    return returns.select("signal", F.inline("ahead")).where(F.col("value").isNotNull())


def exact_medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """The exact median of `value` for each combination of the keys, which must be few. `value` has no null or NaN.

    Values are only counted, never sorted or gathered: each pass cuts the range that holds a middle value into bins, and goes
    on with the bin it is in, until that has one value. So no task holds a group, however large it is.
    """
    group = F.struct(*keys)
    found = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    middle = F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    open_ranges = found.select(group.alias("key"), F.posexplode(middle).alias("half", "rank"), "low", "high").toArrow().to_pylist()
    schema = f"key {found.select(group.alias('key')).schema['key'].dataType.simpleString()}, half int, rank long, low double, high double"
    done = []
    while open_ranges:
        done += [x for x in open_ranges if x["low"] == x["high"]]
        open_ranges = [x for x in open_ranges if x["low"] != x["high"]]
        if not open_ranges:
            break
        ranges = F.broadcast(values.sparkSession.createDataFrame(open_ranges, schema))  # two for each combination of keys
        # Halves keep the width finite. The greatest value gets a bin beyond the others, so that each pass ends nearer.
        share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        inside = values.join(ranges, (group == F.col("key")) & F.col("value").between(F.col("low"), F.col("high")))
        bins = inside.groupBy("key", "half", "rank", F.when(F.col("value") == F.col("high"), BINS).otherwise(F.floor(share * (BINS - 1))).alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        counted = sorted(bins.toArrow().to_pylist(), key=lambda x: x["bin"])  # BINS + 1 for each range at most
        for one in open_ranges:
            for part in (x for x in counted if x["key"] == one["key"] and x["half"] == one["half"]):
                if one["rank"] < part["n"]:
                    one["low"], one["high"] = part["low"], part["high"]
                    break
                one["rank"] -= part["n"]
    both = values.sparkSession.createDataFrame(done, schema)
    return both.groupBy("key").agg((F.sum(F.col("low") / 2)).alias("median")).select("key.*", "median")


def signal_backtest(enriched: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """signal, horizon, events, mean_return, median_return and win_rate (share of returns above 0), for every signal and horizon.

    A signal without returns has 0 events and nulls.
    """
    checkpoint_root(enriched.sparkSession)
    returns = forward_returns(enriched, horizons).checkpoint()
    keys = ["signal", "horizon"]
    figures = returns.groupBy(*keys).agg(
        F.count("*").alias("events"), F.avg("value").alias("mean_return"), F.avg((F.col("value") > 0).cast("double")).alias("win_rate")
    )
    every = enriched.sparkSession.createDataFrame([(s, h) for s in (*SIGNAL_COLUMNS, ANY_BAR) for h in horizons], "signal string, horizon int")
    found = every.join(figures, keys, "left").join(exact_medians(returns, keys), keys, "left")
    return found.select(*keys, F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "mean_return", F.col("median").alias("median_return"), "win_rate")
