"""Readers for the landed tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.schema import QUOTE_FEED, TABLE_SCHEMAS, require_bar_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Known tables use their declared schema (no inference)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def quote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed bar feed. Fails if its files lack a required column, which the declared schema would read as NULL."""
    require_bar_columns(spark.read.parquet(table_path(data_dir, "quote_feed")).columns)
    return read_table(spark, data_dir, "quote_feed")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_csv")


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "universe")


def wide_download(spark: SparkSession, data_dir: str) -> DataFrame:
    # One struct column per ticker; the set of columns varies, so it is read as stored.
    return read_table(spark, data_dir, "wide_download")


def read_landed_files(spark: SparkSession, paths: str | list[str], file_format: str = "parquet") -> DataFrame:
    """Read vendor bar files as they landed (parquet or json) into raw bar rows.

    All files of one format are read in one scan with the feed's declared
    schema, matching fields by name; text fields stay text until typing and
    fields absent from a file read as NULL. CSV files, whose field order
    varies per file, go through `candela.sources.landed_csv` instead.
    """
    if file_format not in ("parquet", "json"):
        raise ValueError(f"unsupported landed file format {file_format!r}; parse CSV lines with landed_csv")
    return spark.read.schema(QUOTE_FEED).format(file_format).load(paths)
