"""A quality classifier by compression.

Two zstandard dictionaries are built, from good and from bad texts. A text resembles the side whose dictionary
compresses it better; the difference, per byte, becomes a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.samples import bounded_texts, labelled_sample

# Texts are compressed in pieces of this size, so that the dictionary counts throughout a long text.
PIECE = 1024
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
# About so many texts of each label build the dictionaries and the calibration, half each.
TEXTS_PER_LABEL = 2000
FEATURES = 3


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression (the intercept last), by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        move = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(x.shape[1]), slope)
        weights -= move
        if np.abs(move).max() < 1e-9:
            break
    return weights


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for raw in (self.good, self.bad):
            table = zstandard.ZstdCompressionDict(raw)
            table.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(dict_data=table, write_content_size=False, write_dict_id=False))
        return found

    @staticmethod
    def features(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float, float]:
        """The normalised difference of the compressed sizes, the same for short texts only, and the good size."""
        data = (text or "").encode()
        pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
        good, bad = (sum(len(compressor.compress(piece)) for piece in pieces) for compressor in compressors)
        ratio = (bad - good) / max(good, bad, 1)
        return ratio, ratio / (1 + len(data) / 200), good / max(len(data), 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.column_stack([features, np.ones(len(features))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of the texts, or their raw bytes where there are too few to train one."""
    pieces = [data[at : at + PIECE] for data in (text.encode() for text in texts) for at in range(0, len(data), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"        "


def learn_quality(labelled: DataFrame, per_label: int = TEXTS_PER_LABEL) -> CompressionModel:
    """Learn from rows of doc_id, text and label (1 good, 0 bad), by a bounded sample of each label.

    Rows without label are left out, null texts count as empty. With one label only, all texts get that side.
    """
    sample = bounded_texts(labelled_sample(labelled.select("doc_id", "text", "label"), "label", per_label))
    rows = sample.withColumn("fit", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).orderBy("doc_id", "text").toArrow().to_pandas()
    sides = [[x for x in rows[rows.fit & (rows.label == side)].text if x] for side in (1, 0)]
    model = CompressionModel(_dictionary(sides[0]), _dictionary(sides[1]), np.zeros(FEATURES + 1))
    rest = rows[~rows.fit]
    if len(rest):
        compressors = model.compressors()
        model.weights = fit_logistic(np.array([model.features(x, compressors) for x in rest.text]), rest.label.to_numpy(float))
    return model


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; null texts are scored as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        compressors = own.compressors()
        for batch in batches:
            if batch.num_rows:
                features = np.array([own.features(text.as_py(), compressors) for text in batch.column("text")])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.score(features))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
