"""Prepares a document table for training: clean, deduplicate, mix and tokenize.

Each stage takes the Spark session, the documents that the stage before it kept and the folder of the tables.
Every stage is written as Parquet and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import bpe, language, line_windows, mixture, set_join
from candela.llm.queries import RANK_FILE
from candela.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the corpus's languages."""
    return language.in_known_language(docs, language.learn_profiles(docs, None), language.least_score(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents with nothing left go."""
    found = line_windows.drop_repeated_passages(docs).where("n_removed = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return set_join.one_per_group(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source up to its share of the mix, some more than once."""
    return mixture.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text, and make sure that the ids decode to it again."""
    # Whole documents are long rows; fewer of them at a time keep the Python workers small.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    tokenizer = bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    hashed = docs.select("doc_id", "lang", "source", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    decoded = bpe.encode_and_decode(hashed, tokenizer, data="text")
    exact = F.assert_true(F.xxhash64("text") == F.col("text_hash"), "token ids do not decode to the text")
    return decoded.select("doc_id", "lang", "source", "ids", F.coalesce(exact.cast("int"), F.size("ids")).alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("mixture", weighted_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the token ids of the final mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
