"""The published dataset: Snappy Parquet with one folder per ticker, and the summary CSV.

The dataset is read back with a declared schema, so `ticker` is always a
string equal to the written text (leading zeros, '^', '=' and '.' included)
and filters on it prune folders instead of reading them.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from candela.schema import ENRICHED_BARS, SUMMARY

# Bound file size at scale: a ticker's history is small, but a task may hold
# many tickers and one folder receives one file per writing task.
MAX_RECORDS_PER_FILE = 5_000_000

# Stores that only jobs read keep their tickers in so many folders, so that their cost does not grow with the number of tickers.
BUCKETS = 64
# The rows of one folder are written by so many tasks at most.
TASKS_PER_BUCKET = 8

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_folders(spark: SparkSession, reader: DataFrameReader, *paths: str) -> DataFrame:
    """Read Parquet files in very many folders.

    Spark starts a task for each folder, up to 10,000, to list its files, and starting them takes longer than the listing.
    Here a few tasks for each core list all of them.
    """
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        return reader.parquet(*paths)
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def bucket_of(ticker: str = "ticker") -> Column:
    """The folder of a ticker in a store kept in buckets."""
    return F.pmod(F.xxhash64(ticker), F.lit(BUCKETS)).cast("int")


def write_buckets(df: DataFrame, path: str) -> str:
    """Write bars as Snappy Parquet with a folder for each bucket of tickers, sorted by ticker and date."""
    (
        df.withColumn("bucket", bucket_of())
        .repartition("bucket", F.pmod(F.xxhash64("Date"), F.lit(TASKS_PER_BUCKET)))
        .sortWithinPartitions("bucket", "ticker", "Date")
        .write.mode("overwrite").partitionBy("bucket")
        .option("compression", "snappy").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .parquet(path)
    )
    return path


def publish_dataset(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> str:
    """Write bars as Snappy Parquet partitioned by ticker, without an index column.

    `mode="overwrite"` replaces the dataset; with `dynamic=True` only the
    tickers present in `df` are replaced and the other folders stay.
    `mode="append"` adds files and removes none, so publishing twice doubles
    every row. Each ticker's rows go to one task, so a folder gets one file
    (Spark drops this shuffle when the rows are already partitioned by
    ticker, as after the indicator windows), sorted by date.
    """
    writer = (
        df.repartition("ticker")
        .sortWithinPartitions("ticker", F.col("Date").asc_nulls_last())
        .write.mode(mode)
        .partitionBy("ticker")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        # Each task moves its own folders into place; otherwise the driver moves all of them, one by one. Appending keeps the
        # latter, so that a run which fails adds nothing.
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    writer.parquet(path)
    return path


def replace_tickers(spark: SparkSession, df: DataFrame, touched: DataFrame, path: str, schema=ENRICHED_BARS) -> None:
    """Replace the partitions of the `touched` tickers by their rows in `df`; other tickers stay.

    A touched ticker without rows is no longer published: its folder is overwritten with a file of no rows. `df` is
    computed once and kept in the checkpoint folder, so it may be read from the dataset itself.
    """
    rows = df.checkpoint()
    publish_dataset(rows, path, dynamic=True)
    gone = touched.select("ticker").join(rows.select("ticker").distinct(), "ticker", "left_anti")
    if gone.isEmpty():
        return
    published = read_folders(spark, spark.read.schema(schema).option("pathGlobFilter", "*.parquet"), path)
    files = published.select("ticker", F.col("_metadata.file_path").alias("file")).join(gone, "ticker", "left_semi")
    for row in files.select(F.regexp_extract("file", "^(.*)/[^/]*$", 1).alias("folder")).distinct().collect():
        # Spark gives the folder as a URI, in which the folder's own escapes are escaped again.
        rows.limit(0).drop("ticker").write.mode("overwrite").parquet(unquote(row.folder))


def load_all(spark: SparkSession, path: str, schema=ENRICHED_BARS) -> DataFrame:
    """Read the whole dataset; files whose names do not end in .parquet are ignored."""
    cols = [f.name for f in schema.fields]
    df = read_folders(spark, spark.read.schema(schema).option("pathGlobFilter", "*.parquet"), path)
    return df.select(*cols)


def load_ticker(spark: SparkSession, ticker: str | None, path: str, schema=ENRICHED_BARS) -> DataFrame:
    """Read one ticker's folder; an empty or missing name loads everything.

    The filter is on the partition column, so only that folder is read. Raises FileNotFoundError when the ticker has no folder.
    """
    df = load_all(spark, path, schema)
    if not ticker:
        return df
    one = df.where(F.col("ticker") == F.lit(ticker))
    if one.isEmpty():
        raise FileNotFoundError(f"no published data for ticker {ticker!r} under {path}")
    return one


def write_summary_csv(summary: DataFrame, path: str, stamp: str) -> str:
    """Write the per-ticker summary as CSV with a header, stamped with one run time.

    Replaces any earlier summary at `path`. `stamp` is ISO-8601 UTC text
    without an offset; it is an argument so a run and its summary agree. The
    summary is one row per ticker; it is gathered into one file after it is
    computed (a shuffle, unlike coalesce, keeps the aggregation parallel).
    """
    stamped = summary.withColumn("updated_at", F.lit(stamp))
    stamped.repartition(1).write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    return path


def read_summary_csv(spark: SparkSession, path: str, schema=SUMMARY) -> DataFrame:
    """Read a summary written by `write_summary_csv` with its declared types."""
    return spark.read.schema(schema).option("header", True).option("pathGlobFilter", "*.csv").csv(path)
