"""Token ids of a corpus as flat binary files that training jobs can map into memory.

Each part of the corpus has a file of unsigned token ids, a file of 64-bit offsets and a file of document ids. The parts
table names them and gives the number of ids before each part, so any token of the corpus has one position.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm.wordhash import slices, span_hashes, text_bytes, word_spans

# So many words are remembered in a worker; the common ones are among the first.
REMEMBERED = 300_000
# Ids read at once, which bounds the working memory.
SLICE_IDS = 1_000_000
# Stands for a missing doc_id in the file of document ids.
NO_ID = -(2**63)
# ASCII letters and digits are 1, other visible ASCII signs but the apostrophe 2.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Local files are mapped into memory when read."""
    place = urlparse(folder)
    if place.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), place.path
    return fs.FileSystem.from_uri(folder)


def piece_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each piece, and for each text the number of its first piece (with a final total).

    White space separates pieces, and so does the border between an ASCII letter or digit and an ASCII sign other
    than the apostrophe.
    """
    starts, ends, _ = word_spans(data, bounds)
    kind = _KIND[data]
    borders = np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1
    borders = borders[~np.isin(borders, bounds)]
    starts, ends = np.sort(np.concatenate([starts, borders])), np.sort(np.concatenate([ends, borders]))
    return starts, ends, np.searchsorted(starts, bounds)


class WordEncoder:
    """Encodes texts piece by piece, each distinct one once. `definition` is the JSON text of a tokenizer."""

    def __init__(self, definition: str, end: int | None):
        self.definition, self.end = definition, [] if end is None else [end]
        self.tokenizer, self.known = None, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tokenizer": None, "known": {}}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text begins (with a final total)."""
        data, bounds = text_bytes(texts)
        starts, ends, first = piece_spans(data, bounds)
        codes, kinds = pd.factorize(span_hashes(data, starts, ends))
        at = np.empty(len(kinds), dtype=np.int64)
        at[codes[::-1]] = np.arange(len(codes))[::-1]
        keys, raw = kinds.tolist(), data.tobytes()
        found = list(map(self.known.get, keys))
        new = [n for n, ids in enumerate(found) if ids is None]
        for n, ids in zip(new, self._ids([raw[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])):
            found[n] = ids
            if len(self.known) < REMEMBERED:
                self.known[keys[n]] = ids
        # One pool holds the ids of the distinct pieces, then the end mark, which follows each text's last piece.
        found.append(array("I", self.end).tobytes())
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        pool = np.frombuffer(b"".join(found), dtype=np.uint32)
        pieces = np.insert(codes, first[1:], len(found) - 1)
        total = np.append(0, np.cumsum(sizes[pieces]))
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[pieces] - total[:-1], sizes[pieces]) + np.arange(total[-1])]
        return ids, total[first + np.arange(len(first))]


def write_token_files(documents: DataFrame, definition: str, folder: str, end: int | None = None) -> str:
    """Write the token ids of all texts, in ascending doc_id order, and return the folder for `read_token_files`.

    `definition` is a tokenizer's JSON text. Its tokens must not cross white space, nor the border between an ASCII letter or
    digit and an ASCII sign other than the apostrophe, so that each distinct piece is encoded once. `end` is an id that follows each document. A null text is empty, a null doc_id comes first, and rows with the same doc_id are ordered by a hash
    of their text; repeated rows stay repeated. Other columns are ignored. A task that runs again writes new files,
    and the parts table, written last, names the files that count.
    """
    shared = documents.sparkSession.sparkContext.broadcast(WordEncoder(definition, end))
    largest = max(Tokenizer.from_str(definition).get_vocab().values(), default=0)
    kind = np.dtype("<u2" if max(largest, end or 0) < 1 << 16 else "<u4")
    files, path = file_system(folder)
    files.create_dir(f"{path}/data", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        encoder, (files, path) = shared.value, file_system(folder)
        part = TaskContext.get().partitionId()
        name = f"data/{part:06d}-{uuid.uuid4().hex[:12]}"
        documents, total = 0, 0
        with (
            files.open_output_stream(f"{path}/{name}.tokens") as tokens,
            files.open_output_stream(f"{path}/{name}.offsets") as offsets,
            files.open_output_stream(f"{path}/{name}.documents") as keys,
        ):
            for piece in (piece for batch in chain([first], batches) for piece in slices(batch)):
                ids, bounds = encoder.encode(piece.column("text"))
                tokens.write(ids.astype(kind).tobytes())
                offsets.write((bounds[:-1] + total).astype("<u8").tobytes())
                keys.write(piece.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                documents, total = documents + piece.num_rows, total + len(ids)
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "file": [name], "id_bytes": [kind.itemsize], "documents": [documents], "tokens": [total]}
        )

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = (F.asc_nulls_first("doc_id"), F.xxhash64("text"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(write, "part long, file string, id_bytes long, documents long, tokens long")
    written.write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = documents.sparkSession.read.parquet(f"{folder}/written")
    parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of the files: doc_id, start, n_tokens and tokens.

    `start` is the number of ids of all documents before it. `tokens` holds the ids as little-endian unsigned 32-bit
    integers, whatever size the files use.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets, keys = (
                np.frombuffer(files.open_input_file(f"{path}/{row['file']}.{name}").read_buffer(), dtype=kind)
                for name, kind in (("tokens", f"<u{row['id_bytes']}"), ("offsets", "<u8"), ("documents", "<i8"))
            )
            bounds = np.append(offsets, len(tokens)).astype(np.int64)
            at = 0
            while at < len(keys):
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_IDS, side="right")) - 1)
                ids = tokens[bounds[at] : bounds[end]].astype("<u4")
                places = pa.py_buffer((4 * (bounds[at : end + 1] - bounds[at])).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[at:end], mask=keys[at:end] == NO_ID), pa.array(bounds[at:end] + row["base"]),
                        pa.array(np.diff(bounds[at : end + 1])), pa.Array.from_buffers(pa.binary(), end - at, [None, places, pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "n_tokens", "tokens"],
                )
                at = end

    parts = spark.read.parquet(f"{folder}/parts")
    # A row stands for a whole file, so each gets a task of its own.
    spread = parts.repartition(max(1, parts.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
