"""The vendor's wide download: one struct column per ticker, one row per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import nan_to_null
from candela.operators.joins import join_small
from candela.operators.audits import STATUS_EMPTY, STATUS_MISSING, STATUS_OK, requested_tickers

FIELDS = ["Open", "High", "Low", "Close", "Volume"]


def column_name_for(ticker: Column) -> Column:
    """The wide column of a ticker: lower case, every character other than a-z and 0-9 as '_'."""
    return F.regexp_replace(F.lower(ticker), "[^a-z0-9]", "_")


def ticker_columns(wide: DataFrame) -> list[str]:
    """Struct columns of the wide table, i.e. one per ticker."""
    return [f.name for f in wide.schema.fields if isinstance(f.dataType, T.StructType)]


def wide_to_long(wide: DataFrame) -> DataFrame:
    """One row per date and ticker column, dropping nothing.

    Built with inline(array(struct(...))): a NULL struct gives five NULL
    fields and NaN stays NaN. (Unpivoting struct columns directly can turn
    another struct's NULLs into zeros.)
    """
    cols = ticker_columns(wide)
    if not cols:
        raise ValueError("the wide download has no ticker columns")
    entries = [
        F.struct(F.lit(c).alias("ticker"), *[F.col(f"`{c}`.{f}").cast("double").alias(f) for f in FIELDS])
        for c in cols
    ]
    return wide.select("Date", F.inline(F.array(*entries))).select("Date", "ticker", *FIELDS)


def fetch_wide_download(
    wide: DataFrame, universe: DataFrame, watchlist: str | None = "core", fail_if_empty: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Long raw bars for a watchlist from the wide download, and coverage per requested ticker.

    A requested ticker reads the column named after it; tickers without a
    column are skipped. Empty bars (NULL struct, or all five fields NULL or
    NaN) are dropped and NaN becomes NULL. Coverage gives rows and a status of
    ok, empty (column without a bar) or missing (no column). Raises ValueError
    when no bar results, as a failed download would.
    """
    long = wide_to_long(wide).withColumnRenamed("ticker", "_column")
    present = F.lit(False)
    for f in FIELDS:
        present = present | nan_to_null(F.col(f)).isNotNull()
    bars = long.where(present).select("Date", "_column", *[nan_to_null(F.col(f)).alias(f) for f in FIELDS])

    requested = requested_tickers(universe, watchlist).withColumn("_column", column_name_for(F.col("ticker")))
    out = join_small(bars, requested, "_column", "inner").select("Date", *FIELDS, "ticker")

    columns = wide.sparkSession.createDataFrame([(c,) for c in ticker_columns(wide)], "_column string")
    counts = bars.groupBy("_column").agg(F.count(F.lit(1)).alias("rows"))
    coverage = (
        requested.join(columns.withColumn("_has", F.lit(True)), "_column", "left")
        .join(counts, "_column", "left")
        .select(
            "ticker",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.when(F.col("rows") > 0, F.lit(STATUS_OK))
            .when(F.col("_has"), F.lit(STATUS_EMPTY))
            .otherwise(F.lit(STATUS_MISSING))
            .alias("status"),
        )
    )
    if fail_if_empty and out.isEmpty():
        raise ValueError("the download produced no bars for the requested tickers")
    return out, coverage
