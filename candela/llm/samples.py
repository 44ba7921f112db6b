"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import saved, small_side

# A sample of texts holds at most so many bytes.
MOST_BYTES = 32_000_000


def remainder(key: str, parts: int) -> Column:
    """CRC-32 of the key's decimal text modulo `parts`, which deals rows into fixed folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About `per_label` rows of each label, or all where there are fewer.

    A row is chosen by a hash of its key, so that every run takes the same rows. Rows without a label are left out.
    """
    # Counts are broadcast, so that rows with a common label are not sent to one task.
    counts = small_side(saved(rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("rows_with_label"))))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) * F.col("rows_with_label") < per_label * 1_000_000
    return rows.join(counts, label).where(chosen).drop("rows_with_label")


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """doc_id, text and label of about `per_label` documents of each label.

    `labels` has doc_id and label; of several labels of a document the largest counts. The labels are sampled first, so
    only the texts of the sample are read further.
    """
    one = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = saved(labelled_sample(one, "label", per_label))
    return documents.select("doc_id", "text").join(small_side(chosen), "doc_id")


def bounded_texts(sample: DataFrame, most: int = MOST_BYTES) -> DataFrame:
    """The rows of a sample of a few thousand texts, in a random order, up to this many bytes of text."""
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    held = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(order)
    return sample.withColumn("held", held).where(F.col("held") <= most).drop("held")
