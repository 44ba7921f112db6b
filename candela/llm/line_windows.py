"""Removal of passages that repeat across documents, by overlapping windows of three parts.

A part is a line, or a piece of a long line. Any passage of 50 words has three parts or more, so it has windows of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.components import saved, small_side
from candela.llm.expressions import bound

WINDOW = 3
# While a line has more than 24 words left, a piece ends with a sentence of at least 8 words, or after 24.
PIECE = r"""(?s)\s*+(?=(?:\S++\s++){24}\S)(?:(?:\S++\s++){8,24}?(?<=[.!?]["')”»]{0,2}\s{1,3})|(?:\S++\s++){24})|.+"""
# The fewest characters that 25 words take.
LONG = 49


def parts_of(line: Column) -> Column:
    """The pieces of a line, which make it up again; one for a line of up to 24 words."""
    return F.when(F.length(line) < LONG, F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)))


def later_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows of consecutive parts occur again: key_id, key_hash and the sorted `starts` in that document.

    Documents are ordered by doc_id (null first), then by a hash of the text. The first occurrence of a window
    is left out, and so are windows of blank lines. A text with fewer parts is one window.
    """
    hashes = F.transform(F.flatten(F.transform(F.split("text", "\n"), parts_of)), lambda part: F.xxhash64(F.rtrim(part)))
    blank = F.xxhash64(F.lit(""))

    def windows_of(own: Column) -> Column:
        every = F.sequence(F.lit(0), F.greatest(F.size(own) - window, F.lit(0)))
        places = F.filter(every, lambda at: F.exists(F.slice(own, at + 1, window), lambda part: part != blank))
        return F.transform(places, lambda at: F.struct(at.alias("start"), F.xxhash64(F.slice(own, at + 1, window)).alias("window")))

    windows = documents.select(
        F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_hash"), F.inline(bound(hashes, windows_of))
    )
    place = F.struct("key_id", "key_hash", "start")
    repeated = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    # Saved, so that the join has a stage of its own, in which a passage with very many places can be split.
    repeated = small_side(saved(repeated.select("window", "first")), 5)
    return (
        windows.join(repeated, "window").where(place != F.col("first"))
        .groupBy("key_id", "key_hash").agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the parts that a later occurrence of a window covers.

    The columns stay, with the shortened `text`; `n_lines` and `n_removed` count the lines of the whole text and
    those of which nothing is left. Overlapping windows remove a part once. A null text stays null with no lines.
    Repeated rows are one document and are shortened alike.
    """
    later = saved(later_windows(documents, window)).toDF("later_id", "later_hash", "starts")
    # The documents' own columns stay in one value, so that none of their names can clash.
    found = documents.select(F.struct("*").alias("row")).join(
        small_side(later, "4 + size(starts)"),
        F.col("row.doc_id").eqNullSafe(F.col("later_id")) & (F.xxhash64("row.text") == F.col("later_hash")), "left",
    )

    def uncovered(own: Column) -> Column:
        # Between two sorted starts lie the lines after the first window's end.
        before, after = F.concat(F.array(F.lit(-window)), "starts"), F.concat("starts", F.array(F.size(own)))
        return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(own, a + window + 1, F.greatest(b - a - window, F.lit(0)))))

    def joined(left: Column) -> Column:
        # The pieces of one line follow each other, and a new line begins where the number changes.
        return F.array_join(F.transform(left, lambda x, at: F.when(F.get(left, at - 1)["line"] != x["line"], F.concat(F.lit("\n"), x["part"])).otherwise(x["part"])), "")

    text = F.col("row.text")
    numbered = F.flatten(F.transform(
        F.split(text, "\n"), lambda line, number: F.transform(parts_of(line), lambda part: F.struct(number.alias("line"), part.alias("part")))
    ))
    shortened = F.when(F.col("starts").isNotNull(), bound(numbered, uncovered))
    count = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return found.select("row", shortened.alias("left"), count.alias("n_lines")).select(
        *(F.col(f"row.`{name}`") for name in documents.columns if name not in ("text", "n_lines", "n_removed")),
        F.when(F.col("left").isNull(), text).otherwise(bound(F.col("left"), joined)).alias("text"),
        "n_lines", F.when(F.col("left").isNull(), 0).otherwise(F.col("n_lines") - F.size(F.array_distinct("left.line"))).alias("n_removed"),
    )
