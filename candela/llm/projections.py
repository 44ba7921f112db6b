"""Near-duplicate vectors by sorted random projections.

Each pass gives every vector a key, the signs of its products with random directions, and sorts by it. Similar
vectors share the first signs and come close, so each is compared with a bounded number of neighbours. Pairs of up to
twice the angle that links allow make regions, and within a region all vectors are compared in blocks. So a crowd whose
vectors hide each other's neighbours is still compared in full. Passes go on until they find no link between regions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components, saved

PASSES = 16
# So many passes in a row must find no link between regions.
QUIET_PASSES = 8
BITS = 48
NEIGHBOURS = 48
# Vectors of a region that are compared in one block.
BLOCK = 2048


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in double precision at length 1, filled up with zeros, and their numbers of components."""
    rows = [np.asarray(x.values.to_numpy(zero_copy_only=False), dtype=np.float64) for x in column]
    sizes = np.array([len(x) for x in rows])
    found = np.zeros((len(rows), max(sizes, default=0)))
    for own, row in zip(found, rows):
        own[: len(row)] = row / np.abs(row).max()  # first by the largest, which keeps the length finite
    return found / np.sqrt((found * found).sum(axis=1, keepdims=True)), sizes


def directions(size: int, number: int) -> np.ndarray:
    return np.random.default_rng([size, number]).standard_normal((size, BITS))


def _keys(passes: range):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(BITS - 1, -1, -1)
        for batch in batches:
            vectors, sizes = unit_vectors(batch.column("embedding"))
            for number in passes:
                keys = np.zeros(len(sizes), dtype=np.int64)
                for size in np.unique(sizes):
                    own = sizes == size
                    keys[own] = (vectors[own, :size] @ directions(size, number) > 0) @ weights
                numbers = pa.array(np.full(len(keys), number), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [numbers, pa.array(sizes, pa.int32()), pa.array(keys), batch.column("vec_id"), batch.column("embedding")],
                    ["pass", "size", "key", "vec_id", "embedding"],
                )

    return run


def _spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes numbered from 0 with links (a, b), the smallest node that each can reach."""
    least = np.arange(max(a.max(), b.max()) + 1)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def _neighbours(similarity: float):
    """Pairs (a, b) that connect all near ones among `NEIGHBOURS` successive rows.

    Those with `linked` connect the pairs that reach the similarity, the others all pairs of up to twice its angle.
    """
    near = np.cos(min(2 * np.arccos(np.clip(similarity, -1, 1)), np.pi))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = pa.Table.from_batches([batch.slice(start, BLOCK)])
                part = pa.concat_tables([held, part]).combine_chunks() if held is not None else part.combine_chunks()
                vectors, sizes = unit_vectors(part["embedding"].chunk(0))
                group = part["pass"].to_numpy().astype(np.int64) * (1 << 32) + sizes
                ids = part["vec_id"].to_numpy()
                cosines = vectors @ vectors.T
                for linked, least in ((True, similarity), (False, min(near, similarity))):
                    a, b = np.nonzero(np.triu(np.tril(cosines >= least, NEIGHBOURS), 1))
                    same = group[a] == group[b]
                    a, b = a[same], b[same]
                    if len(a):
                        root = _spanning(a, b)
                        node = np.flatnonzero(root != np.arange(len(root)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[node]), pa.array(ids[root[node]]), pa.array(np.full(len(node), linked))], ["a", "b", "linked"]
                        )
                held = part.slice(max(0, part.num_rows - NEIGHBOURS))

    return run


def _least_reached(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the smallest id that it reaches over rows and columns."""
    none = np.iinfo(np.int64).max
    while True:
        before = rows
        rows = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        columns = np.minimum(columns, np.where(linked, rows[:, None], none).min(axis=0, initial=none))
        if (rows == before).all():
            return rows


def _count_links(similarity: float):
    """For each vector of one block, the weight of the vectors of another block that it links with, and one it reaches."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        vectors, sizes = unit_vectors(block["embedding"].chunk(0))
        rows, others = (np.flatnonzero(block[name].to_numpy(zero_copy_only=False)) for name in ("counts", "counted"))
        linked = (vectors[rows] @ vectors[others].T >= similarity) & (sizes[rows][:, None] == sizes[others])
        ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
        linked &= ids[rows][:, None] != ids[others]
        return pa.table({"vec_id": ids[rows], "links": linked @ copies[others], "reached": _least_reached(linked, ids[rows], ids[others])})

    return run


def _regions(firsts: DataFrame, similarity: float) -> DataFrame:
    """The regions of near vectors, as node and component. Every link that a pass finds is inside one."""
    kind = firsts.schema["embedding"].dataType.simpleString()
    regions, start, passes = None, 0, PASSES
    while True:
        keyed = firsts.mapInArrow(_keys(range(start, start + passes)), f"pass int, size int, key long, vec_id long, embedding {kind}")
        ordered = keyed.repartitionByRange("pass", "size", "key", "vec_id").sortWithinPartitions("pass", "size", "key", "vec_id")
        pairs = saved(ordered.mapInArrow(_neighbours(similarity), "a long, b long, linked boolean").distinct())
        if regions is not None:
            left, right = regions.toDF("a", "left"), regions.toDF("b", "right")
            across = pairs.where("linked").join(left, "a", "left").join(right, "b", "left").where("coalesce(left, a) != coalesce(right, b)")
            if across.isEmpty():
                return regions
            pairs = pairs.select("a", "b").unionByName(regions.toDF("a", "b"))
        regions = saved(connected_components(pairs.select("a", "b")))
        start, passes = start + passes, QUIET_PASSES


def similar_vectors(embeddings: DataFrame, similarity: float = 0.95) -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id and kept.

    Two vectors link when their cosine, in double precision, reaches the similarity. `n_links` counts a vector's links,
    `component_id` is the smallest vec_id it can reach, `kept` marks that one. Vectors that are null, empty or zero, or
    hold null or non-finite components, or have another number of components, do not link. Repeated rows count once.
    A link between regions that none of the passes brings together can be missed; no pair below the similarity is linked.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").distinct()
    valid = rows.where(finite & F.col("vec_id").isNotNull())
    # Equal vectors are compared once, as their smallest vec_id.
    copies = saved(valid.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    groups = _regions(copies.select(F.col("first").alias("vec_id"), "embedding"), similarity)
    sizes = groups.groupBy("component").agg(F.ceil((F.count("*") + 1) / BLOCK).cast("int").alias("blocks"))
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    placed = (
        members.join(sizes, "component").join(copies, F.col("node") == F.col("first"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    )
    # Every block of a region meets every other; (i, j) counts the links of block i into block j.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = F.array_distinct(F.concat(
        F.transform(every, lambda other: F.struct(F.col("block").alias("i"), other.cast("long").alias("j"))),
        F.transform(every, lambda other: F.struct(other.cast("long").alias("i"), F.col("block").alias("j"))),
    ))
    met = saved(
        placed.select("component", F.explode(cells).alias("cell"), "block", F.col("node").alias("vec_id"), "embedding", "copies")
        .select("component", "cell.i", "cell.j", "vec_id", "embedding", "copies", (F.col("block") == F.col("cell.i")).alias("counts"), (F.col("block") == F.col("cell.j")).alias("counted"))
        .groupBy("component", "i", "j").applyInArrow(_count_links(similarity), "vec_id long, links long, reached long")
    )
    links = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = connected_components(met.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    found = (
        copies.join(links, F.col("first") == F.col("vec_id"), "left").drop("vec_id")
        .join(reached, F.col("first") == F.col("node"), "left")
        .select(
            F.col("embedding").alias("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    # Ids of vectors that can't link have no counterpart.
    known = valid.join(found, F.col("embedding") == F.col("vector")).select("vec_id", "n_links", "component_id")
    others = rows.where(~F.coalesce(finite & F.col("vec_id").isNotNull(), F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
