"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every vector is stored with its angles to a few reference directions. By the triangle inequality for angles, those of two
vectors bound the angle between them, and with the norms their inner product. Rows are compared in small ranges of similar
angles, and an anchor scores only the ranges whose bounds overlap the scores that it still looks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import saved

REFERENCES = 8
# The reference directions are chosen from so many rows.
REFERENCE_SAMPLE = 1024
# Rows in one range of similar angles, anchors in one group, and the least and most rows in one block.
RANGE, ANCHORS, LEAST_ROWS, MOST_ROWS = 256, 4096, 4096, 65_536
# Components count in steps of 1 / SCALE. Larger ones than LARGEST steps could exceed an integer score.
SCALE, LARGEST = 256, 1 << 24
# Sums of whole numbers up to this size are exact in double precision.
EXACT = float(1 << 53)
# No score reaches this size.
BEYOND = 1 << 62


def matrix(column: pa.Array | pa.ChunkedArray, width: int = 0, kind: type = np.float64, fill: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up to the longest, or to `width`."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets))
    found = np.full((len(column), max(width, sizes.max(initial=0))), fill, dtype=kind)
    found[np.arange(found.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def reference_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors of a sample that lie far apart: each is the one furthest from those before it."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    units = vectors[norms > 0] / norms[norms > 0, None]
    chosen = units[:1]
    while 0 < len(chosen) < min(count, len(units)):
        chosen = np.vstack([chosen, units[(units @ chosen.T).max(axis=1).argmin()]])
    return chosen


def _measured(references: np.ndarray):
    """Adds norm and angles to the reference directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), references.shape[1])
            known = np.pad(references, ((0, 0), (0, vectors.shape[1] - references.shape[1])))
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            angles = np.arccos(np.clip(vectors @ known.T / np.maximum(norms, 1e-300)[:, None], -1, 1))
            columns = [pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "norm", "angles"])

    return run


def score_bounds(norms: np.ndarray, angles: np.ndarray, other_norms: np.ndarray, other_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the least and the greatest inner product with any of the others, widened by what rounding may lose."""
    low, high = other_angles.min(axis=0, initial=np.pi), other_angles.max(axis=0, initial=0)
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1, initial=0)
    furthest = np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low), np.pi).min(axis=1, initial=np.pi)
    most, least = (np.cos(x) + sign * 1e-7 for x, sign in ((nearest, 1), (furthest, -1)))
    top = norms * np.maximum(most * other_norms.max(), most * other_norms.min())
    bottom = norms * np.minimum(least * other_norms.max(), least * other_norms.min())
    return np.floor(bottom) - 1, np.ceil(top) + 1


class Best:
    """The highest scores of each window, ties by smaller id. A window is a range of scores that an anchor looks for."""

    def __init__(self, windows: int, count: int):
        self.count = count
        self.scores = np.full((windows, count), -BEYOND)
        self.ids = np.full((windows, count), np.iinfo(np.int64).max)

    def add(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(window)
        window = np.concatenate([np.repeat(touched, self.count), window])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, window))
        place = np.arange(len(order)) - np.searchsorted(window[order], window[order])
        first = order[place < self.count]
        self.scores[touched], self.ids[touched] = scores[first].reshape(-1, self.count), ids[first].reshape(-1, self.count)


def _search(count: int, same_label: bool):
    """The best rows of one block for each window of one group of anchors."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = pa.schema([("anchor_id", pa.int64()), ("window", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not rows.num_rows or not anchors.num_rows:
            return found.empty_table()
        width = max(matrix(rows["vector"]).shape[1], matrix(anchors["vector"]).shape[1])
        wanted, wanted_ids, wanted_labels = matrix(anchors["vector"], width), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        norms, angles = anchors["norm"].to_numpy(), matrix(anchors["angles"])
        # An anchor with fewer windows than others gets some that no score is in.
        low, high = (matrix(anchors[name], kind=np.int64, fill=fill) for name, fill in (("low", BEYOND), ("high", -BEYOND)))
        windows = low.shape[1]
        best = Best(len(wanted) * windows, count)

        row_angles, labels = matrix(rows["angles"]), rows["label"].to_numpy()
        nearest = row_angles.argmin(axis=1) if row_angles.shape[1] else np.zeros(len(labels), dtype=np.int64)
        own = row_angles[np.arange(len(labels)), nearest] if row_angles.shape[1] else nearest
        order = np.lexsort((own, nearest, labels))
        vectors, ids, row_norms = matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["norm"].to_numpy()
        exact = norms.max() * row_norms.max() < EXACT
        for start in range(0, len(order), RANGE):
            part = order[start : start + RANGE]
            bottom, top = score_bounds(norms, angles, row_norms[part], row_angles[part])
            needed = np.maximum(low, best.scores[:, -1].reshape(-1, windows))
            open_windows = (top[:, None] >= needed) & (bottom[:, None] <= high)
            first, last = labels[part[0]], labels[part[-1]]
            fits = (first <= wanted_labels) & (wanted_labels <= last) if same_label else (first != last) | (wanted_labels != first)
            some = np.flatnonzero(open_windows.any(axis=1) & fits)
            if not len(some):
                continue
            if exact:
                scores = (wanted[some] @ vectors[part].T).astype(np.int64)
            else:
                scores = wanted[some].astype(np.int64) @ vectors[part].T.astype(np.int64)
            valid = ((wanted_labels[some][:, None] == labels[part]) == same_label) & (wanted_ids[some][:, None] != ids[part])
            for window in range(windows):
                a, b = np.nonzero(valid & (scores >= needed[some, window][:, None]) & (scores <= high[some, window][:, None]))
                if len(a):
                    best.add(some[a] * windows + window, scores[a, b], ids[part][b])
        window, place = np.nonzero(best.scores != -BEYOND)
        columns = [wanted_ids[window // windows], window % windows, best.ids[window, place], best.scores[window, place]]
        return pa.table([pa.array(x, pa.int64()) for x in columns], schema=found)

    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, count: int, same_label: bool) -> DataFrame:
    """anchor_id, window, vec_id, score and rank of the best rows for each window of each anchor.

    Every block of rows meets every group of anchors in a task of its own, so no task grows with the data.
    """
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    left = rows.withColumn("block", block).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    right = anchors.withColumn("group", group).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    right = right.toDF(*right.columns)  # both sides come from the same rows, and need columns of their own
    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(
        _search(count, same_label), "anchor_id long, window long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For each anchor and positive the hardest negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `embeddings` has vec_id, embedding and label; `is_anchor` is a condition on them. Components count in whole steps of
    1/256, rounded down, and a score is the inner product of those steps. Higher scores come first, ties go to the smaller vec_id.
    An anchor's positives are its best `positives` other rows of the same label. A positive's negatives are the best
    `negatives` rows of other labels whose score is at most the positive's and at least `percent` percent of it.

    Rows with a null in vec_id, label or vector, or with a component that is not finite or is 65,536 or more in size, take no part.
    Of rows with the same vec_id the one with the smallest label and vector counts. Shorter vectors are filled up with zeros.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    whole = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
    one = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding", is_anchor.alias("anchor"))).alias("row"))
    rows = saved(one.select("vec_id", F.xxhash64("row.label").alias("label"), F.col("row.embedding").alias("embedding"), "row.anchor").select(
        "vec_id", "label", steps.alias("vector"), F.coalesce("anchor", F.lit(False)).alias("anchor")
    ))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).toArrow()
    references = reference_directions(matrix(sample["vector"]))
    schema = "vec_id long, label long, vector array<int>, anchor boolean, norm double, angles array<double>"
    rows = saved(rows.mapInArrow(_measured(references), schema))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    tasks = 2 * embeddings.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-sizes.rows // min(MOST_ROWS, max(LEAST_ROWS, sizes.rows // tasks))))
    groups = max(1, -(-sizes.anchors // ANCHORS))

    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    everything = anchors.withColumns({"low": F.array(F.lit(-BEYOND + 1)), "high": F.array(F.lit(BEYOND))})
    near = saved(_best_rows(rows, everything, blocks, groups, positives, True))
    chosen = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))  # `positives` each
    least = F.transform("near.score", lambda x: F.ceil(x * percent / 100).cast("long"))
    windows = chosen.select("anchor_id", least.alias("low"), F.col("near.score").alias("high"))
    looking = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _best_rows(rows, looking, blocks, groups, negatives, False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    named = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
