"""Chat formatting of logged conversations, without the snapshots that a longer log contains.

A chat service often logs the whole conversation so far at each turn. A rolling hash over the turns names every
prefix of every conversation; a conversation whose full hash is a proper prefix of another is dropped
before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import saved, small_side

TEMPLATE = ("<|", "|>\n", "\n<|end|>\n")


def _turns(conversations: DataFrame) -> DataFrame:
    """conv_id and the turns as values that sort in the order of the conversation."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", F.struct(
        F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.lit(1), text).alias("second_hash"), text.alias("text"),
    ).alias("said"))


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Each distinct turn's position and the hash of all turns up to it: conv_id and prefix. No texts are moved.

    Turns are ordered by `turn` (null last), then role and a hash of the text. Repeated rows are one turn. A null role is `unknown`,
    a null text empty. A null conv_id is a conversation of its own.
    """
    turns = _turns(conversations).select("conv_id", F.col("said").dropFields("text").alias("said")).distinct()
    order = Window.partitionBy("conv_id").orderBy("said")
    numbered = turns.withColumn("position", F.row_number().over(order))

    def rolling(seed: int):
        # Each term holds its position, so the sum depends on the order of the turns.
        return F.sum(F.xxhash64(F.lit(seed), "position", "said.role", "said.text_hash", "said.second_hash").cast("decimal(20,0)")).over(order)

    return numbered.select("conv_id", F.struct("position", rolling(1), rolling(2)).alias("prefix"))


def longest_conversations(prefixes: DataFrame) -> DataFrame:
    """conv_id, turns and copies of the conversations that no other conversation continues.

    Of equal conversations the smallest conv_id stays, and `copies` counts them all.
    """
    whole = prefixes.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    equal = whole.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = (
        prefixes.select("conv_id", "prefix")
        .join(whole.select(F.col("conv_id").alias("id"), F.col("prefix.position").alias("turns")), F.expr("conv_id <=> id"))
        .where(F.col("prefix.position") < F.col("turns")).select("prefix").distinct()
    )
    return equal.join(continued, "prefix", "left_anti").select("conv_id", F.col("prefix.position").alias("turns"), "copies")


def render_conversations(conversations: DataFrame, template: tuple[str, str, str] = TEMPLATE) -> DataFrame:
    """One row for each conversation to train on: conv_id, turns, copies and the rendered `text`.

    `template` is what stands before a role, between role and text, and after a text. Other columns are ignored.
    """
    kept = saved(longest_conversations(saved(turn_prefixes(conversations)))).withColumnRenamed("conv_id", "id")
    before, between, after = map(F.lit, template)
    said = _turns(conversations).join(small_side(kept, 5), F.expr("conv_id <=> id"))
    messages = F.transform("turns_said", lambda x: F.concat(before, x["role"], between, x["text"], after))
    return (
        said.groupBy("conv_id", "turns", "copies").agg(F.array_sort(F.collect_set("said")).alias("turns_said"))
        .select("conv_id", "turns", "copies", F.array_join(messages, "").alias("text"))
    )
