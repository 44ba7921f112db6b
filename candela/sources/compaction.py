"""Repair of a published dataset in which runs in append mode have piled up the same bars."""

from __future__ import annotations

import decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.joins import join_small
from candela.schema import ENRICHED_BARS
from candela.sources import store


def latest_rows(spark: SparkSession, path: str, schema: T.StructType = ENRICHED_BARS) -> DataFrame:
    """Each (ticker, Date) once, of the tickers that hold one more than once: the whole row of the run that wrote last.

    A run is told by when its files were written, so a dataset must not have been copied since without keeping those times.
    """
    names = [name for name in schema.fieldNames() if name not in ("ticker", "Date")]
    rows = store.read_folders(spark, spark.read.schema(schema).option("pathGlobFilter", "*.parquet"), path)
    repeated = rows.groupBy("ticker", "Date").count().where("count > 1").select("ticker").distinct().checkpoint()
    # One number, not a struct, so that Spark picks the rows with a hash aggregate. The name only tells apart files written at one time.
    written = F.unix_micros(F.col("_metadata.file_modification_time")).cast("decimal(19,0)") * F.lit(decimal.Decimal(10**19))
    written = (written + F.xxhash64("_metadata.file_name")).cast("decimal(38,0)")
    piled = join_small(rows.select("*", written.alias("_written")), repeated, "ticker", "left_semi")
    kept = piled.groupBy("ticker", "Date").agg(*(F.max_by(name, "_written").alias(name) for name in names))
    return kept.select(*schema.fieldNames())


def compact_dataset(spark: SparkSession, path: str, staging_path: str, schema: T.StructType = ENRICHED_BARS) -> int:
    """Rewrite the dataset so that each (ticker, Date) stands in it once, from the latest run. Returns the number of rows written.

    Only tickers with repeated bars are rewritten; a compact dataset stays as it is. The kept rows are first written to
    `staging_path`, a new folder for each compaction. If the run dies while it replaces folders, call it again with the same
    staging path: it then puts the staged rows in place instead of reading the half-replaced dataset.
    """
    try:
        staged = spark.read.schema("rows long").parquet(f"{staging_path}/complete").agg(F.max("rows")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        staged = None
    if staged is None:
        latest_rows(spark, path, schema).write.mode("overwrite").parquet(f"{staging_path}/rows")
        staged = spark.read.schema(schema).parquet(f"{staging_path}/rows").count()
        spark.range(1).select(F.lit(staged).cast("long").alias("rows")).write.mode("overwrite").parquet(f"{staging_path}/complete")
    if staged:
        store.publish_dataset(spark.read.schema(schema).parquet(f"{staging_path}/rows"), path, dynamic=True)
    return staged
