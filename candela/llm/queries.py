"""Ready-made runs of the training-data operators over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import bpe, chat, compression, language, line_windows, mixture, projections, set_join, token_files, toxicity
from candela.llm.samples import labelled_texts, remainder
from candela.session import scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
# The id that ends each document in the token files.
END = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return set_join.similar_groups(_documents(spark, folder), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    found = line_windows.drop_repeated_passages(_documents(spark, folder))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _documents(spark, folder).select("doc_id", "text", "lang").withColumn("held_out", remainder("doc_id", 4) == 2)
    profiles = language.learn_profiles(documents.where("not held_out"))
    return language.identify(documents.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return bpe.encode_and_decode(_documents(spark, folder).select("doc_id", "text"), _tokenizer(), data="text").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of each document."""
    return mixture.mix_sources(_documents(spark, folder)).drop("text_hash")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    return projections.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.95)


def _labelled(spark: SparkSession, folder: str, label: str, known: Column, per_label: int) -> DataFrame:
    """A sample of the documents whose label may be known: doc_id, text and label."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    return labelled_texts(_documents(spark, folder), labels.where(known), per_label)


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from three quarters of the labels."""
    model = compression.learn_quality(_labelled(spark, folder, "quality", remainder("doc_id", 4) != 2, compression.TEXTS_PER_LABEL))
    return _decided(compression.score_quality(_documents(spark, folder), model), remainder("doc_id", 4) == 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from two thirds of the labels."""
    model = toxicity.learn_toxicity(_labelled(spark, folder, "toxic", remainder("doc_id", 3) != 1, toxicity.TEXTS_PER_LABEL))
    return _decided(toxicity.score_toxicity(_documents(spark, folder), model), remainder("doc_id", 3) == 1)


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations that no other one continues, rendered for training."""
    return chat.render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in the corpus's token files, and a checksum of its ids as the files hold them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)) as file:
        files = token_files.write_token_files(_documents(spark, folder), file.read(), scratch_path(spark, "token-files"), END)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
