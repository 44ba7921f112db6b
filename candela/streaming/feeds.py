"""The landed bar feed read as a stream.

Every job reads the landing folder with the feed's declared schema (no
inference) and keeps its progress in a checkpoint, so a stopped job resumes
where it stopped and no file is applied twice. Sinks are either Spark's
exactly-once file sink or `foreachBatch` writes keyed by the batch id, which a
replayed batch simply rewrites. Running results are kept in plain Parquet
files, so they need no state store on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import DEFAULT_AS_OF, DEFAULT_PERIOD
from candela.functions import is_blank_bar, nan_to_null
from candela.operators import quality
from candela.operators.joins import join_small
from candela.operators.selection import coerce_types
from candela.plans.daily import daily_input, enrich
from candela.schema import CLEAN_BARS, QUOTE_FEED
from candela.sources import store


def read_feed_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet bar files landing in `landing_dir` (matching `glob`)."""
    reader = spark.readStream.schema(QUOTE_FEED).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the landed feed table at `path`, be it a single file or a folder of files.

    A file stream takes a plain path for a folder. A pattern may name either, so the last letter is given as one.
    """
    return spark.readStream.schema(QUOTE_FEED).parquet(f"{path[:-1]}[{path[-1]}]")


def _not_blank() -> F.Column:
    return ~is_blank_bar(F.col("Open"), F.col("High"), F.col("Low"), F.col("Close"), F.col("Volume"))


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# What the history keeps of each bar: enough to choose the newest delivery and to fill gaps again. The last three are folders.
HISTORY = T.StructType(
    [
        T.StructField("seq", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()), *CLEAN_BARS.fields,
        *(T.StructField(name, T.LongType()) for name in ("generation", "bucket", "batch")),
    ]
)
# Tickers are dealt into so many buckets, and a batch reads only the buckets of its own tickers.
BUCKETS = 64
# After so many batches their files are merged into one for each bucket.
COMPACT_EVERY = 32
COMPACTED = -1

TYPED_STREAM_COLUMNS = ["seq", "delivery_id", "Date", "Open", "High", "Low", "Close", "Volume", "ticker"]


def typed_bars(stream: DataFrame) -> DataFrame:
    """Non-blank rows with a ticker, typed: prices as doubles, Volume as BIGINT."""
    rows = stream.where(F.col("ticker").isNotNull()).where(_not_blank())
    return coerce_types(rows).select(*TYPED_STREAM_COLUMNS)


def streaming_ingest(stream: DataFrame, sink_path: str, checkpoint: str):
    """Append typed raw bars to a Parquet folder with the exactly-once file sink.

    Runs until the landed files are consumed. A restart from the same
    checkpoint continues after the last committed batch, so every row lands
    exactly once.
    """
    writer = typed_bars(stream).writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return _run(writer, checkpoint)


def read_ingested(spark: SparkSession, sink_path: str) -> DataFrame:
    """Rows committed by `streaming_ingest` (the sink's log hides uncommitted files)."""
    schema = T.StructType([QUOTE_FEED[c] for c in ("seq", "delivery_id", "Date")] + [
        T.StructField(c, T.DoubleType()) for c in ("Open", "High", "Low", "Close")
    ] + [T.StructField("Volume", T.LongType()), T.StructField("ticker", T.StringType())])
    return spark.read.schema(schema).parquet(sink_path)


def streaming_coverage(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Running per-ticker delivery counts, kept as what each batch adds to them.

    A batch writes its counts per (ticker, delivery) and its (ticker, Date)
    pairs, which give the distinct deliveries and bars without keeping sets per
    ticker. Both go to folders of the batch's own that a replay rewrites, so no
    row counts twice. Readers add the batches up.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ticker").isNotNull())
        pairs = rows.groupBy("ticker", "delivery_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~_not_blank()).alias("blank_rows"),
            F.max("seq").alias("last_seq"),
        )
        bars = rows.where(_not_blank() & F.col("Date").isNotNull()).select("ticker", "Date").distinct()
        pairs.write.mode("overwrite").parquet(f"{out_path}/pairs/batch={batch_id}")
        bars.write.mode("overwrite").parquet(f"{out_path}/bars/batch={batch_id}")

    _run(stream.select(*TYPED_STREAM_COLUMNS).writeStream.foreachBatch(add), checkpoint)


def read_coverage(spark: SparkSession, out_path: str) -> DataFrame:
    """The coverage table from the counts written by `streaming_coverage`."""
    pairs = spark.read.parquet(f"{out_path}/pairs").groupBy("ticker", "delivery_id").agg(
        F.sum("rows").alias("rows"), F.sum("blank_rows").alias("blank_rows"), F.max("last_seq").alias("last_seq")
    )
    bars = spark.read.parquet(f"{out_path}/bars").select("ticker", "Date").distinct()
    per = pairs.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("blank_rows").cast("bigint").alias("blank_rows"),
        F.count(F.col("delivery_id")).cast("bigint").alias("deliveries"),
        F.max("last_seq").alias("last_seq"),
    )
    dates = bars.groupBy("ticker").agg(F.count(F.lit(1)).cast("bigint").alias("bars"))
    return per.join(dates, "ticker", "left").select(
        "ticker", "rows", "blank_rows", "deliveries", F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"), "last_seq"
    )


def _latest_close(bars: DataFrame) -> DataFrame:
    """Per ticker the greatest Date, and on it the close and the place (`order`) of the newest delivery."""
    newest = bars.groupBy("ticker", "Date").agg(F.max_by("close", "order").alias("close"), F.max("order").alias("order"))
    return newest.groupBy("ticker").agg(
        F.max("Date").alias("Date"), F.max_by("close", "Date").alias("close"), F.max_by("order", "Date").alias("order")
    )


def streaming_latest_close(spark: SparkSession, stream: DataFrame, deliveries: DataFrame, out_path: str, checkpoint: str) -> None:
    """Each ticker's latest date and the close the newest delivery gives for it.

    The state is one row per ticker. Each batch merges its own rows into the
    state that the batch before left (NULL landing oldest, ties by larger seq)
    and writes the result to the other one of two folders, so a replayed batch
    finds what it started from.
    """
    landing = deliveries.select("delivery_id", "landed_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ticker").isNotNull() & F.col("Date").isNotNull()).where(_not_blank())
        rows = join_small(rows, landing, "delivery_id", "left")
        bars = rows.select("ticker", "Date", nan_to_null(F.col("Close")).alias("close"), quality.delivery_order().alias("order"))
        if batch_id:
            bars = bars.unionByName(spark.read.parquet(f"{out_path}/turn={(batch_id - 1) % 2}").select(*bars.columns))
        _latest_close(bars).write.mode("overwrite").parquet(f"{out_path}/turn={batch_id % 2}")

    _run(stream.select(*TYPED_STREAM_COLUMNS).writeStream.foreachBatch(merge), checkpoint)


def read_latest_close(spark: SparkSession, out_path: str) -> DataFrame:
    """The state written by `streaming_latest_close`. The older of its two folders holds nothing newer, so both are merged."""
    latest = _latest_close(spark.read.parquet(out_path))
    return latest.select("ticker", F.col("Date").alias("last_date"), "close")


def refresh_on_arrival(
    spark: SparkSession,
    stream: DataFrame,
    deliveries: DataFrame,
    universe: DataFrame,
    history_path: str,
    dataset_path: str,
    checkpoint: str,
    as_of=DEFAULT_AS_OF,
    period: str = DEFAULT_PERIOD,
    watchlist: str | None = "broad",
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Keep the published dataset current as bar files land.

    Each micro-batch (1) stores the newest delivery's row of each of its bars,
    with the landing time, in a history with folders for buckets of tickers,
    (2) finds the tickers it touched after the run's filters, and (3) recomputes
    those tickers over their whole history with the same rule and replaces their
    partitions. Only the buckets of touched tickers are read. The newest of each
    batch's newest is the newest of all, so copies are dropped before any row is
    shuffled. A replayed batch overwrites only its own folders, so no row is
    applied twice.

    Every `compact_every` batches a new generation of the history begins with
    one row for each bar, so the number of files read stays bounded. Earlier
    generations are never read again. History, checkpoint and `compact_every` belong together.
    """
    landing = deliveries.select("delivery_id", "landed_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = quality.prepare_raw(join_small(batch, landing, "delivery_id", "left"))
        generation = batch_id // compact_every
        if batch_id and batch_id % compact_every == 0:
            compact_history(spark, history_path, generation)
        _keep(quality.dedup_newest(rows), history_path, generation, batch_id)
        own = read_history(spark, history_path, generation).where(F.col("batch") == batch_id)
        touched = daily_input(own, universe, as_of, period, watchlist).select("ticker", "bucket").distinct().checkpoint()
        buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]  # BUCKETS at most
        if not buckets:
            return
        history = daily_input(read_history(spark, history_path, generation, buckets), universe, as_of, period, watchlist)
        touched = touched.select("ticker")
        mine = join_small(history, touched, "ticker", "left_semi")
        store.replace_tickers(spark, enrich(mine, newest_delivery=True), touched, dataset_path)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def _keep(winners: DataFrame, history_path: str, generation: int, batch: int) -> None:
    places = {"generation": F.lit(generation), "bucket": F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS)), "batch": F.lit(batch)}
    (
        winners.withColumns(places).select(*HISTORY.fieldNames())
        .repartition("bucket", "ticker").sortWithinPartitions("bucket", "ticker", "Date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("generation", "bucket", "batch").parquet(history_path)
    )


def compact_history(spark: SparkSession, history_path: str, generation: int) -> None:
    """Begin a generation with the newest row of each bar of the generation before."""
    earlier = read_history(spark, history_path, generation - 1).drop("generation", "bucket", "batch")
    _keep(quality.dedup_newest(earlier), history_path, generation, COMPACTED)


def read_history(spark: SparkSession, history_path: str, generation: int, buckets: list[int] | None = None) -> DataFrame:
    """One generation of the history written by `refresh_on_arrival`, or some of its buckets; other folders are not read."""
    history = spark.read.schema(HISTORY).parquet(history_path).where(F.col("generation") == generation)
    return history if buckets is None else history.where(F.col("bucket").isin(buckets))
