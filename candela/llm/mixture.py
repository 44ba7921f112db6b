"""Mixing of sources to target weights, counted in words.

Every document gets a random key by hash. Within a source the keys order the documents, and the mix takes
whole passes over the source and then the documents up to the exact rest of its budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import saved, small_side

# A run of characters other than ASCII white space.
WORD = r"\S++"
# Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (3, 1, 2)
# Documents in one block of a source's order.
BLOCK_ROWS = 50_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """For each source its number, rows, size, target and blocks.

    The targets share `share` times all words by weight. None exceeds `most` times its source: the excess goes to the others
    by weight. With the sources ordered by how soon they are full, the common level is the highest that
    any of them allows after all before it are full.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("full", F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap"))
        .withColumn("left", F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", F.max((share * F.sum("source_size").over(every) - F.col("full")) / F.col("left")).over(every))
    )
    return sources.select(
        "source", "number", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"),
        F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"),
    )


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    One row for each row of `documents`: doc_id, text_hash, size (its words; 0 for a null text), source_size, target and
    taken. A null source is a source of its own, last in order. The taken words of a source add up to its
    target without fraction, so one document of each source may be taken in part. Other columns are ignored.
    """
    sized = saved(documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ))
    targets = source_targets(sized, weights, share, most)
    key = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(2**40))
    rows = sized.alias("a").join(targets.alias("b"), F.expr("a.source <=> b.source")).select(
        "doc_id", "text_hash", "size", "number", "source_size", "target", key.alias("key"),
        F.floor(key / 2**40 * F.col("blocks")).alias("block"),
    )
    # The words before each block, then within it, give the words before each document.
    sums = rows.groupBy("number", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("number", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "block").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    before = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - before))
    return rows.join(offsets, ["number", "block"]).select(
        "doc_id", "text_hash", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix: a row for each time one is taken, with the same columns.

    A document taken in part keeps its first words. Documents that the mix takes no word of are gone.
    Repeated rows share evenly what the mix takes of them, rounded down. `options` are those of `mix_sources`.
    """
    taken = (
        mix_sources(documents, **options)
        .groupBy(F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"), F.col("size").alias("mix_size"))
        .agg(F.floor(F.avg("taken")).alias("mix_taken")).where("mix_taken > 0")
    )
    joined = documents.join(small_side(saved(taken)), F.col("doc_id").eqNullSafe(F.col("mix_id")) & (F.xxhash64("text") == F.col("mix_hash")))
    whole = F.array_repeat(F.col("mix_size"), F.floor(F.col("mix_taken") / F.col("mix_size")).cast("int"))
    part = F.filter(F.array(F.col("mix_taken") % F.col("mix_size")), lambda words: words > 0)
    words = F.regexp_extract_all("text", F.lit(rf"\s*{WORD}"), F.lit(0))
    text = F.when(F.col("mix_words") == F.col("mix_size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("mix_words").cast("int")), "")
    )
    changed = {"text": text} | ({"n_chars": F.length(text).cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    return joined.withColumn("mix_words", F.explode(F.concat(whole, part))).select(
        *(changed.get(name, F.col(name)).alias(name) for name in documents.columns)
    )
