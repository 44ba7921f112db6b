"""Values on which the sources of bars disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import PRICE_COLUMNS
from candela.functions import DECIMAL_PATTERN
from candela.operators.joins import join_small
from candela.operators.selection import coerce_types, drop_empty_bars

# Prices this near are the same quote: half a cent, or the noise of single precision in large prices.
PRICE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-7


def vendor_disagreements(rows: DataFrame, deliveries: DataFrame, order: F.Column) -> DataFrame:
    """One row per ticker, day, field and pair of sources whose values differ: source_a, source_b, value_a, value_b.

    `rows` are raw bars of all feeds. Each source is taken at its word in force: of its rows for a ticker and day, the one that is
    greatest by `order`, whole. Missing values agree with anything, and so does volume text that is no number. source_a comes
    first in the alphabet. Rows of unknown deliveries, blank rows and rows without ticker or Date don't count.
    """
    known = drop_empty_bars(rows).where(F.col("ticker").isNotNull() & F.col("Date").isNotNull())
    typed = coerce_types(known.withColumn("_number", F.col("Volume").rlike(DECIMAL_PATTERN)))
    typed = join_small(typed, deliveries.select("delivery_id", "landed_at", "source"), "delivery_id")
    fields = [*PRICE_COLUMNS, "Volume"]
    values = [F.when(F.col("_number"), F.col(name)).alias(name) if name == "Volume" else F.col(name) for name in fields]
    held = typed.groupBy("ticker", F.to_date("Date").alias("day"), "source").agg(F.max_by(F.struct(*values), order).alias("bar"))

    # One entry per source, so the pairs of a day are few however many rows it has.
    days = held.groupBy("ticker", "day").agg(F.collect_list(F.struct("source", "bar")).alias("sources")).where(F.size("sources") > 1)
    pairs = days.select("ticker", "day", "sources", F.explode("sources").alias("a")).select("ticker", "day", "a", F.explode("sources").alias("b"))
    compared = [
        F.struct(F.lit(name).alias("field"), F.col(f"a.bar.{name}").cast("double").alias("value_a"), F.col(f"b.bar.{name}").cast("double").alias("value_b"),
                 (F.col(f"a.bar.{name}") != F.col(f"b.bar.{name}")).alias("differ"))
        for name in fields
    ]
    found = pairs.where("a.source < b.source").select("ticker", "day", F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b"), F.inline(F.array(*compared)))
    apart = F.abs(F.col("value_a") - F.col("value_b"))
    larger = F.greatest(F.abs("value_a"), F.abs("value_b"))
    far = (F.col("field") == "Volume") | ((apart > PRICE_TOLERANCE) & (apart > RELATIVE_TOLERANCE * larger))
    return found.where(F.col("differ") & far).select("ticker", "day", "field", "source_a", "source_b", "value_a", "value_b")
