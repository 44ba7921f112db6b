"""Exact similarity join of documents on their sets of word shingles.

Documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Equal sets are joined first. Between different sets the work depends on their size:

* Light sets list all their subsets of the size that a linked partner must share. Two
  light sets link only if they have such a subset in common.
* Heavy sets enter an inverted list for each of their rarest shingles, enough of them that
  linked sets must meet in one list. The lists are scanned for pairs whose sizes
  and positions still allow the overlap.

The boundary is the size up to which listing subsets costs less than scanning lists, by
the sizes and list lengths found in the data. Every candidate pair is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import connected_components, saved, small_side
from candela.llm.wordhash import mix, shingle_sets, slices

# Sets above this size are always heavy.
LIGHT_LIMIT = 24
# Shingles counted together while the commonest are sought.
COUNTED_TOGETHER = 4_000_000
# At most so many common shingles are sent to the tasks (16 bytes each).
COMMON_LIMIT = 1 << 20

# Each entry of a list is first compared with so many others, before all that may still link are.
NEIGHBOURS = 8
SKETCH_BITS = 512


def least_overlap(a: int, b: int, percent: int) -> int:
    """The fewest shared elements with which sets of these sizes reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(size: int, percent: int) -> list[int]:
    """The overlaps that a set of this size needs with partners of all possible sizes."""
    partners = range(-(-percent * size // 100), 100 * size // percent + 1)
    return sorted({least_overlap(size, other, percent) for other in partners if other})


def prefix_length(size: int, percent: int) -> int:
    """How many of its first elements a set must enter to meet each linked partner."""
    return size - -(-percent * size // 100) + 1


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """For each of so many groups of hashes, whether the set has an odd number of them; packed into integers.

    One element more or less flips one bit, so two sets differ in at least as many elements as sketches do in bits.
    """
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _long_sketch(shingles: np.ndarray) -> np.ndarray | None:
    """A sketch of two to four bits an element, for sets so large that SKETCH_BITS tell little about them."""
    bits = 1 << (2 * len(shingles) - 1).bit_length()
    return _sketch(shingles, bits) if bits > SKETCH_BITS else None


def _bits_apart(x: Column, y: Column) -> Column:
    """In how many bits two sketches of the same length differ."""
    bits = F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(bits, F.lit(0), lambda total, one: total + one)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _measure(words: int):
    """Rows that describe one document's set, and rows with counts of shingles that repeat."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
         ("sketch", pa.list_(pa.int64())), ("long_sketch", pa.list_(pa.int64())), ("light", pa.list_(pa.int64())), ("common", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
    )

    def counted(pending: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(pending), return_counts=True)
        often = times > 1
        row = {name: [None] for name in schema.names}
        row |= {"common": [_signed(values[often])], "times": [times[often]]}
        return pa.RecordBatch.from_pydict(row, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, seen, held = [], set(), 0
        for part in (part for batch in batches for part in slices(batch)):
            sizes, ids, sketches, longer, light = [], [], [], [], []
            for shingles in shingle_sets(part.column("text"), words):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                sketches.append(_sketch(shingles) if len(shingles) else None)
                longer.append(_long_sketch(shingles) if len(shingles) else None)
                light.append(_signed(shingles) if 0 < len(shingles) <= LIGHT_LIMIT else None)
                if len(shingles) and ids[-1] not in seen:
                    seen.add(ids[-1])
                    pending.append(shingles)
                    held += len(shingles)
            none = [None] * len(sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash")]
                + [pa.array(x, f.type) for x, f in zip([sizes, ids, sketches, longer, light, none, none], list(schema)[2:])],
                schema=schema,
            )
            if held > COUNTED_TOGETHER:
                yield counted(pending)
                pending, seen, held = [], set(), 0
        if pending:
            yield counted(pending)

    return run


def light_boundary(sets: DataFrame, percent: int) -> int:
    """The largest size up to which listing subsets costs less than scanning inverted lists."""
    items = sets.where("light is not null").dropDuplicates(["set_id"]).select("n_shingles", F.explode("light").alias("shingle"))
    lists = items.groupBy("shingle").agg(F.count("*").alias("length"))
    scans = items.join(lists, "shingle").groupBy("n_shingles").agg(F.avg("length").alias("length"))
    lengths = {row.n_shingles: row.length for row in scans.collect()}  # at most LIGHT_LIMIT rows
    boundary = 0
    for size in range(1, LIGHT_LIMIT + 1):
        listed = sum(comb(size, shared) for shared in subset_sizes(size, percent))
        if listed > prefix_length(size, percent) * (1 + lengths.get(size, 1.0)):
            break
        boundary = size
    return boundary


def _subsets(shingles: np.ndarray, percent: int) -> list[int]:
    """Hashes of all subsets with which a partner could reach the similarity."""
    total, keys = shingles.sum(dtype=np.uint64), []
    for shared in subset_sizes(len(shingles), percent):
        if shared <= len(shingles):
            left_out = np.array(list(combinations(range(len(shingles)), len(shingles) - shared)), dtype=np.int64)
            keys.append(mix(total - shingles[left_out].sum(axis=1, dtype=np.uint64) + np.uint64(shared)))
    return np.concatenate(keys)


def _entries(words: int, percent: int, boundary: int, common):
    """Rows of (key, set_id, size, place): the subsets of light sets, the list entries of heavy ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = common.value
        seen = set()
        for part in (part for batch in batches for part in slices(batch)):
            keys, ids, sizes, places = [], [], [], []

            def enter(found: np.ndarray, own: int, size: int, place: np.ndarray) -> None:
                keys.append(found)
                ids.append(np.full(len(found), own))
                sizes.append(np.full(len(found), size))
                places.append(place)

            for shingles in shingle_sets(part.column("text"), words):
                size = len(shingles)
                if not size or (own := _set_id(shingles)) in seen:
                    continue
                if len(seen) < COUNTED_TOGETHER:
                    seen.add(own)
                if size <= boundary:
                    found = _subsets(shingles, percent)
                    enter(found, own, size, np.zeros(len(found), dtype=np.int64))
                if 100 * size > percent * boundary:
                    first = prefix_length(size, percent)
                    at = np.searchsorted(known, shingles)
                    often = np.where(known[at] == shingles, times[at], 0)
                    rare = np.flatnonzero(often == 0)[:first]
                    if len(rare) < first:
                        rare = np.lexsort((shingles, often))[:first]
                    enter(shingles[rare], own, size, np.arange(len(rare)))
            if keys:
                columns = [_signed(np.concatenate(keys)), *(np.concatenate(x) for x in (ids, sizes, places))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["key", "set_id", "size", "place"])

    return run


def _whole_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            found = [x for x in shingle_sets(part.column("text"), words) if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(x) for x in found], pa.int64()), pa.array([_signed(x) for x in found], pa.list_(pa.int64()))],
                ["set_id", "shingles"],
            )

    return run


def _near_by_long_sketches(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets without those whose long sketches show too many differences.

    The longer of two sketches is folded once to the length of the other; pairs without two comparable sketches stay.
    """
    long = sets.where("long_sketch is not null").select("set_id", "n_shingles", "long_sketch").dropDuplicates(["set_id"])
    x, y = F.col("x"), F.col("y")
    length = F.least(F.size(x), F.size(y))

    def folded(sketch: Column) -> Column:
        halves = F.slice(sketch, 1, length), F.slice(sketch, length + 1, length)
        return F.when(F.size(sketch) > length, F.zip_with(*halves, lambda a, b: a.bitwiseXOR(b))).otherwise(sketch)

    comparable = F.greatest(F.size(x), F.size(y)) <= 2 * length
    apart = F.when(comparable, (100 + percent) * _bits_apart(folded(x), folded(y)) > (100 - percent) * (F.col("m") + F.col("n")))
    both = pairs.join(long.toDF("a", "m", "x"), "a", "left").join(long.toDF("b", "n", "y"), "b", "left")
    return both.where(~F.coalesce(apart, F.lit(False))).select("a", "b")


def _verified(texts: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that reach the similarity. Only the texts of these sets are hashed again."""
    pairs = saved(_near_by_long_sketches(sets, pairs, percent))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = sets.join(ids, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    wanted = small_side(saved(wanted.toDF("wanted_id")))
    # Not saved: the shuffle that drops repeated sets also serves both joins.
    whole = (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
        .mapInArrow(_whole_sets(words), "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    )
    shared = F.size(F.array_intersect("left", "right"))
    compared = pairs.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b").withColumn("shared", shared)
    return compared.where(100 * F.col("shared") >= percent * (F.size("left") + F.size("right") - F.col("shared"))).select("a", "b")


def common_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles in ascending order, and how often each occurs; at most COMMON_LIMIT of them."""
    counted = saved(
        counts.select(F.explode(F.arrays_zip("common", "times")).alias("x")).groupBy("x.common").agg(F.sum("x.times").alias("times"))
    )
    # Few hundred classes of frequencies tell down to which one all shingles fit.
    rate = F.floor(8 * F.log2(F.col("times").cast("double")))
    held, least = 0, None
    for row in counted.groupBy(rate.alias("rate")).agg(F.count("*").alias("shingles"), F.min("times").alias("least")).orderBy(F.desc("rate")).collect():
        held += row.shingles
        if held > COMMON_LIMIT:
            break
        least = row.least
    found = counted.where(F.col("times") >= F.lit(least)).toArrow()
    known, times = found["common"].to_numpy().view(np.uint64), found["times"].to_numpy()
    order = np.argsort(known)
    return np.append(known[order], np.uint64(2**64 - 1)), np.append(times[order], 0)


def grouped_sets(documents: DataFrame, sets: DataFrame, counts: DataFrame, words: int, percent: int) -> DataFrame:
    """The groups of different shingle sets that links connect, as node and component.

    First each list entry is compared with a few neighbours only, in a random order of each list. That joins
    most of a group of near copies. Then all pairs that may link and are not yet in one group are compared.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    boundary = light_boundary(sets, percent)
    entries = texts.mapInArrow(
        _entries(words, percent, boundary, spark.sparkContext.broadcast(common_shingles(counts))),
        "key long, set_id long, size long, place long",
    ).repartition("key").dropDuplicates(["key", "set_id"])  # one shuffle serves this and the windows over lists
    listed = Window.partitionBy("key")
    sketches = sets.where("set_id is not null").select("set_id", "sketch").distinct()
    shared = entries.withColumn("others", F.count("*").over(listed)).where("others > 1").drop("others")
    shared = saved(shared.join(sketches, "set_id"))

    def possible(a: Column, b: Column) -> Column:
        # Behind the first element that a pair shares, both sets must still hold the rest of the overlap,
        # and their sketches must not show more differences than the similarity leaves.
        rest = F.least(a["size"] - a["place"], b["size"] - b["place"])
        return (
            (a["set_id"] != b["set_id"]) & (percent * F.greatest(a["size"], b["size"]) <= 100 * F.least(a["size"], b["size"]))
            & ((100 + percent) * rest >= percent * (a["size"] + b["size"]))
            & ((100 + percent) * _bits_apart(a["sketch"], b["sketch"]) <= (100 - percent) * (a["size"] + b["size"]))
        )

    entry = F.struct("set_id", "size", "place", "sketch")
    pair = (F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b"))
    order = listed.orderBy(F.xxhash64("key", "set_id"))
    behind = F.array(*(F.lag(entry, step).over(order) for step in range(1, NEIGHBOURS + 1)))
    neighbours = (
        shared.select(entry.alias("a"), behind.alias("behind"))
        .select("a", F.explode(F.filter("behind", lambda x: possible(F.col("a"), x))).alias("b"))
    )
    near = connected_components(_verified(texts, sets, neighbours.select(*pair).distinct(), words, percent))
    placed = shared.join(near, F.col("set_id") == F.col("node"), "left").select("key", F.coalesce("component", "set_id"), entry)
    rest = placed.toDF("key", "left", "a").join(placed.toDF("key", "right", "b"), "key").where("left < right").where(possible(F.col("a"), F.col("b")))
    links = _verified(texts, sets, rest.select(*pair).distinct(), words, percent)
    return connected_components(links.unionByName(near.toDF("a", "b")))


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id, group_id, set_id and text_hash.

    Words are runs of characters other than ASCII white space; A-Z count as a-z. `component_id`
    is the smallest doc_id that can be reached over links, `group_id` names the group and `set_id`
    the shingle set. A document without words (null, empty or blank text) has no shingles,
    a null group and only its own doc_id. Repeated rows stay repeated; other columns are ignored.
    """
    rows = saved(
        documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            _measure(words),
            "doc_id long, text_hash long, n_shingles long, set_id long, sketch array<long>, "
            "long_sketch array<long>, light array<long>, common array<long>, times array<long>",
        )
    )
    sets = rows.where("n_shingles is not null").drop("common", "times")
    groups = grouped_sets(documents, sets, rows.where("common is not null").select("common", "times"), words, percent)
    labels = groups.toDF("set_id", "group_id")
    classes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = saved(classes.join(labels, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id")))
    least = classes.groupBy("group_id").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "group_id").select("set_id", "group_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_id", "set_id", "text_hash"
    )


def one_per_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest doc_id stays.

    Documents without words stay, but repeated rows count as copies. All columns are kept.
    """
    groups = similar_groups(documents, words, percent)
    worded = groups.where("group_id is not null").groupBy("group_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    first = worded.select("first.*").unionByName(groups.where("group_id is null").select("doc_id", "text_hash")).distinct()
    rows = groups.groupBy("doc_id", "text_hash").agg(F.count("*").alias("kept_rows"))
    kept = saved(rows.join(first, rows.doc_id.eqNullSafe(first.doc_id) & (rows.text_hash == first.text_hash), "left_semi"))
    found = documents.join(
        small_side(kept.toDF("kept_id", "kept_hash", "kept_rows")),
        documents.doc_id.eqNullSafe(F.col("kept_id")) & (F.xxhash64(documents.text) == F.col("kept_hash")),
    )
    repeated = found.where("kept_rows > 1").dropDuplicates(["kept_id", "kept_hash"])
    return found.where("kept_rows = 1").unionByName(repeated).select(*(documents[name] for name in documents.columns))
