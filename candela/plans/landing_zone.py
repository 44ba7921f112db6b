"""The dataset of everything that landed, feed rows and CSV files alike, with the delivery behind each bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import BAR_COLUMNS, ENRICHED_COLUMNS
from candela.operators import indicators, quality
from candela.operators.joins import join_small
from candela.operators.selection import coerce_types, drop_empty_bars, union_feeds
from candela.schema import ENRICHED_BARS
from candela.sources import store
from candela.sources.landed_csv import split_landed_csv

TRACED_BARS = T.StructType([*ENRICHED_BARS.fields, T.StructField("delivery_id", T.LongType())])


def landing_order() -> F.Column:
    """Grows from the oldest to the newest row of feed and CSV files together, as `newest_bars` states it."""
    return F.struct(
        F.col("landed_at").isNotNull().alias("known"), "landed_at", F.col("line_no").isNotNull().alias("is_csv"),
        F.coalesce("seq", "delivery_id").alias("number"), "line_no",
    )


def newest_bars(feed: DataFrame, parsed_csv: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One typed row per (ticker, Date) from both sources, whole, with the delivery that supplied it.

    The latest landing wins; an unknown landing time is oldest. Of rows landed together a CSV row wins over a feed row, then
    the larger `seq` of feed rows, or the larger delivery_id and line_no of CSV rows.
    """
    rows = coerce_types(drop_empty_bars(union_feeds(feed, parsed_csv)).where(F.col("ticker").isNotNull()))
    landed = join_small(rows, deliveries.select("delivery_id", "landed_at"), "delivery_id", "left")
    payload = [name for name in (*BAR_COLUMNS, "delivery_id") if name not in ("ticker", "Date")]
    winner = landed.groupBy("ticker", "Date").agg(F.max_by(F.struct(*payload), landing_order()).alias("bar"))
    return winner.select("ticker", "Date", "bar.*").select(*BAR_COLUMNS, "delivery_id")


def run_landing_zone(
    spark: SparkSession, feed: DataFrame, lines: DataFrame, deliveries: DataFrame, dataset_path: str, quarantine_path: str
) -> DataFrame:
    """Publish the enriched bars of all landed files by ticker, each with its delivery, and return them read back.

    CSV lines that cannot become bars are written to `quarantine_path` with delivery_id, line_no and the reason. Filling missing
    prices does not change which delivery a bar is traced to. Earlier results at both paths are replaced.
    """
    parsed = split_landed_csv(lines)
    parsed.where(F.col("reason").isNotNull()).select("delivery_id", "line_no", "reason", "line").write.mode("overwrite").parquet(quarantine_path)
    bars = quality.drop_unfillable(quality.fill_prices(newest_bars(feed, parsed.where(F.col("reason").isNull()), deliveries)))
    store.publish_dataset(indicators.add_indicators(bars).select(*ENRICHED_COLUMNS, "delivery_id"), dataset_path)
    return store.load_all(spark, dataset_path, TRACED_BARS)
