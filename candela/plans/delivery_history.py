"""What each delivery said about each bar: versions of bars over time, and a bar store from which deliveries can be taken back.

The store of `plans.refresh` keeps the row in force only. This one keeps a row of every delivery that sent the bar, so an
older one can return when the delivery that replaced it turns out to be faulty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import BAR_COLUMNS
from candela.operators import quality
from candela.operators.joins import join_small
from candela.schema import CLEAN_BARS
from candela.sources import versions

VALUES = [name for name in BAR_COLUMNS if name not in ("ticker", "Date")]
HISTORY = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("delivery_id", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()), *CLEAN_BARS.fields]
)


def _latest(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The row with the greatest arrival number for each combination of the keys."""
    return rows.groupBy(*keys).agg(*(F.max_by(name, "seq").alias(name) for name in payload), F.max("seq").alias("seq"))


def build_history(rows_with_landing: DataFrame, path: str) -> str:
    """Store the typed, unfilled bars of all deliveries, one per ticker, Date and delivery: the last that it holds."""
    typed = quality.prepare_raw(rows_with_landing)
    rows = _latest(typed, ["ticker", "Date", "delivery_id"], ["landed_at", *VALUES])
    versions.publish(rows_with_landing.sparkSession, rows.select(*HISTORY.fieldNames()), path, buckets=True)
    return path


def retract_deliveries(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Take the rows of these deliveries (`delivery_id`) out of the store; returns the tickers that had any.

    Other tickers are neither read whole nor written. Retracting the same deliveries again changes nothing, and neither does a
    run that is killed.
    """
    faulty = deliveries.select("delivery_id").distinct()
    held = versions.read_version(spark, path, HISTORY)
    touched = join_small(held.select("ticker", "delivery_id"), faulty, "delivery_id", "left_semi").select("ticker").distinct().checkpoint()
    if not touched.isEmpty():
        rows = join_small(versions.read_version(spark, path, HISTORY, tickers=touched), faulty, "delivery_id", "left_anti")
        versions.replace_tickers(spark, rows.select(*HISTORY.fieldNames()), touched, path, buckets=True)
    return touched


def bars_in_force(spark: SparkSession, path: str) -> DataFrame:
    """The clean bars of the store: of each bar the row of the newest delivery, then filled and purged per ticker."""
    winners = quality.dedup_newest(versions.read_version(spark, path, HISTORY).select("seq", "landed_at", *BAR_COLUMNS))
    return quality.drop_unfillable(quality.fill_prices(winners.select(*BAR_COLUMNS))).select(*BAR_COLUMNS)


def bar_versions(rows_with_landing: DataFrame) -> DataFrame:
    """Every version of each bar, with the time from which and until which it was the known one.

    A delivery that repeats the known values starts no version; one that brings earlier values back does. An unknown landing
    time is oldest, and of rows that landed together only the last counts. Nothing is filled; bars without a Date are left out.
    """
    typed = quality.prepare_raw(rows_with_landing.where(F.col("Date").isNotNull()))
    # Few rows of a bar land together, so an aggregation would keep nearly all of them in memory. One order serves all steps.
    order = Window.partitionBy("ticker", "Date").orderBy(F.col("landed_at").asc_nulls_first(), "seq")
    following = typed.withColumn("_next", F.lead(F.struct("landed_at")).over(order))
    rows = following.where(F.col("_next").isNull() | ~F.col("_next.landed_at").eqNullSafe(F.col("landed_at")))
    values = F.struct(*VALUES)
    changed = rows.withColumn("_before", F.lag(values).over(order)).where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return changed.select(
        "ticker", "Date", F.row_number().over(order).cast("bigint").alias("version"), "delivery_id", *VALUES,
        F.col("landed_at").alias("known_from"), F.lead("landed_at").over(order).alias("known_to"),
    )
