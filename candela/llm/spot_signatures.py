"""Document fingerprints from content words that follow common words (spot signatures).

Chains that start at articles and prepositions describe prose, and a small edit changes few of them. Stretches
without such words are described by their runs of words. Every signature depends on a few neighbouring words
only, so equal parts of two texts have equal signatures. All work is done by column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.expressions import bound

# Common words of English, French, German and Spanish.
ANCHORS = (
    "a about after all an and are as at be but by for from had has have he her his in is it its of on or that the their there "
    "they this to was were which who will with would "
    "au aux avec ce ces cette dans de des du elle en est et il la le les leur mais ne ou par pas pour que qui sa se son sont sur un une "
    "als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für ich im in ist mit nach nicht noch oder sich "
    "sie sind um und von war wie wird zu zum zur "
    "al como con del el ella en entre era es esta este fue la las lo los más no para pero por se sin su sus un una y"
).split()
CHAIN = 3


def signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted distinct signatures of a whole text, as integers.

    A signature is the run of `chain` content words that begins right after a common word and skips further
    common words. In a stretch where none began at the last `chain` - 1 content words, one begins at each. From the
    third in a row on, common words are content too. A text without content has one signature; null counts as empty.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def code_of(word: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(word), 1).bitwiseOR(F.lit(1))

    # The code of a common word is negative, that of any other positive.
    codes = F.transform(words, lambda word: F.when(word.isin(anchors), -code_of(word)).otherwise(code_of(word)))

    def skipped(codes: Column) -> Column:
        # Common words become 0, but for those behind two others.
        return F.transform(
            codes, lambda code, at: F.when(code > 0, code).when((F.get(codes, at - 1) < 0) & (F.get(codes, at - 2) < 0), -code).otherwise(F.lit(0))
        )

    def content(codes: Column) -> Column:
        # A content word after a common one is negative, any other positive. The equal numbers before the first
        # word give it runs of its own, so that texts of a few words also share what is equal.
        signed = F.transform(codes, lambda code, at: F.when(F.get(codes, at - 1) == 0, -code).otherwise(code))
        return F.concat(F.array(*[F.lit(1).cast("long")] * (chain - 1)), F.filter(signed, lambda code: code != 0))

    def begins(found: Column, at: Column) -> Column:
        before = F.least(F.lit(1), *(F.signum(F.get(found, at - step)) for step in range(1, chain)))
        return (F.get(found, at) < 0) | (before > 0)

    def chains(found: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(found) - chain), lambda at: begins(found, at))
        runs = F.transform(starts, lambda at: F.hash(*(F.abs(F.get(found, at + step)) for step in range(chain))))
        return F.when(F.size(found) >= chain, runs).otherwise(F.array(F.hash(words)))

    found = bound(codes, lambda codes: bound(skipped(codes), lambda codes: bound(content(codes), chains)))
    return F.array_sort(F.array_distinct(found))


def fingerprint(signatures: Column) -> Column:
    """The signatures as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(left: Column, right: Column, floor: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing where their lengths rule out more than `floor`."""
    longer, shorter = F.greatest(F.size(left), F.size(right)), F.least(F.size(left), F.size(right))
    compared = bound(F.size(F.array_intersect(left, right)), lambda shared: shared / (longer + shorter - shared))
    return F.when(shorter > floor * longer, compared).otherwise(F.lit(0.0))


def similar_documents(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct signature sets with at least this similarity: left_id, right_id and likeness.

    `documents` has doc_id and signatures. Documents with equal signatures are represented by their smallest
    doc_id. Sets meet only in the partition of one length range, through the rarest signatures that
    similar sets must share.
    """
    sets = documents.groupBy("signatures").agg(F.min("doc_id").alias("doc_id")).withColumn("length", F.size("signatures"))
    items = sets.select("doc_id", "length", F.explode("signatures").alias("item"))
    counts = items.groupBy("item").agg(F.count("*").alias("times"))
    needed = F.col("length") - F.ceil(threshold * F.col("length")) + 1
    rare = items.join(counts, "item").groupBy("doc_id", "length").agg(F.sort_array(F.collect_list(F.struct("times", "item"))).alias("found"))
    entries = rare.select("doc_id", "length", F.explode(F.slice("found", F.lit(1), needed.cast("int"))).alias("entry")).where("entry.times > 1")
    # Ranges grow by the factor that similar sets may differ in length, so partners are in the same or the next range.
    part = F.floor(F.log(F.col("length").cast("double")) / -F.log(F.lit(threshold)))
    own = entries.select(F.col("doc_id").alias("left_id"), F.col("length").alias("left_length"), "entry.item", part.alias("part"))
    other = entries.select(
        F.col("doc_id").alias("right_id"), F.col("length").alias("right_length"), "entry.item",
        F.explode(F.array(part, part - 1)).alias("part"),
    )
    close = (F.col("left_length") >= threshold * F.col("right_length")) & (
        (F.col("left_length") < F.col("right_length")) | (F.col("left_length") == F.col("right_length")) & (F.col("left_id") < F.col("right_id"))
    )
    pairs = own.join(other, ["part", "item"]).where(close).select("left_id", "right_id").distinct()
    left, right = sets.select(F.col("doc_id").alias("left_id"), F.col("signatures").alias("a")), sets.select(F.col("doc_id").alias("right_id"), F.col("signatures").alias("b"))
    compared = pairs.join(left, "left_id").join(right, "right_id")
    return compared.select("left_id", "right_id", likeness(F.col("a"), F.col("b"), threshold * 0.999).alias("likeness")).where(F.col("likeness") >= threshold)
