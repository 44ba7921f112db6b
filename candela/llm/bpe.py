"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pre-tokens with array operations over all characters of a batch. A
minimal perfect hash then resolves every pre-token that is itself in the vocabulary.
The others are merged once each, with a heap over a linked list of bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from candela.llm.wordhash import mix, slices, span_hashes, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
# So many merged pre-tokens are remembered in a worker; the common ones are among the first.
REMEMBERED = 200_000
# Bytes or ids handled at once, which bounds the working memory.
SLICE = 500_000


def character_classes() -> np.ndarray:
    """For every code point: letter, number, white space or other."""
    classes = np.zeros(0x110000 + 1, dtype=np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every, places = "".join(map(chr, points)), np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            classes[places[found.start() : found.end()]] = kind
    return classes


def pretoken_starts(points: np.ndarray, texts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Which characters begin a pre-token, for texts that begin at the positions `texts`.

    A pre-token is a contraction, a run of letters, numbers or other characters with at most one space
    before it, or white space; the last white-space character before a run stands alone
    unless it is a space, which the run takes.
    """
    size = len(points)
    own = np.zeros(size + 4, dtype=bool)
    own[texts] = True
    kind = classes[points]
    start = own[:size].copy()
    start[1:] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~own[1:size])
    start[last] = True
    start[last + 1] = points[last] != ord(" ")
    padded = np.append(points, np.zeros(3, dtype=points.dtype))
    quotes = np.flatnonzero((points == ord("'")) & start)
    for text in CONTRACTIONS:
        at = quotes
        for place, letter in enumerate(text[1:], 1):
            at = at[(padded[at + place] == ord(letter)) & ~own[at + place]]
        start[at + 1] = False
        after = at + len(text)
        start[after[after < size]] = True
    return start


class PerfectHash:
    """Maps n known 64-bit keys to the slots 0..n-1 without a collision or a gap.

    Keys are dealt into buckets. Large buckets first, each takes the first seed that sends all of its keys to
    free slots; a bucket with one key simply notes a free slot.
    """

    def __init__(self, keys: np.ndarray):
        self.size, self.buckets = len(keys), max(1, len(keys) // 4)
        bucket = keys % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(bucket.astype(np.int64), minlength=self.buckets))[:-1])
        self.seeds = np.zeros(self.buckets, dtype=np.int64)
        taken = np.zeros(self.size, dtype=bool)
        self.keys, self.places = np.zeros(self.size, dtype=np.uint64), np.zeros(self.size, dtype=np.int64)
        single = []
        for number in sorted(range(self.buckets), key=lambda x: -len(groups[x])):
            own = groups[number]
            if len(own) == 1:
                single.append(number)
            elif len(own):
                seeds = np.arange(1, 257, dtype=np.uint64)
                while True:
                    slots = self._slots(keys[own][None, :], seeds[:, None])
                    ordered = np.sort(slots, axis=1)
                    free = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                    if free.any():
                        break
                    seeds += np.uint64(256)
                found = int(free.argmax())
                self.seeds[number] = seeds[found]
                self._put(slots[found], keys, own, taken)
        for number, slot in zip(single, np.flatnonzero(~taken)[: len(single)]):
            self.seeds[number] = -1 - slot
            self._put(np.array([slot]), keys, groups[number], taken)

    def _put(self, slots, keys, own, taken):
        taken[slots], self.keys[slots], self.places[slots] = True, keys[own], own

    def _slots(self, keys, seeds):
        return (mix(keys + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the known keys, -1 for unknown ones."""
        seeds = self.seeds[(keys % np.uint64(self.buckets)).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, self._slots(keys, seeds.view(np.uint64)))
        return np.where(self.keys[slots] == keys, self.places[slots], -1)


class Tokenizer:
    """A byte-level BPE vocabulary, given as the bytes of each token and its rank, which is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.classes = character_classes()
        words = list(ranks)
        lengths = np.array([len(x) for x in words])
        self.ids = np.array([ranks[x] for x in words], dtype=np.int32)
        data, ends = np.frombuffer(b"".join(words), dtype=np.uint8), np.cumsum(lengths)
        self.vocabulary = PerfectHash(span_hashes(data, ends - lengths, ends))
        self.data = data
        self.starts, self.lengths = (np.zeros(self.ids.max() + 1, dtype=np.int64) for _ in range(2))
        self.starts[self.ids], self.lengths[self.ids] = ends - lengths, lengths
        self.merged: dict[int, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Read a rank file: one token on each line, as base64 text and its rank."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(word): int(rank) for word, rank in (line.split() for line in file if line.strip())})

    def merge(self, piece: bytes) -> list[int]:
        """Merge the bytes of one pre-token, the lowest-ranked and leftmost neighbours first."""
        rank_of, size = self.ranks.get, len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        # An entry packs rank, start and end of a possible token, so that integers order the heap.
        bits = size.bit_length()
        mask = (1 << bits) - 1
        heap = []
        for left in range(size - 1):
            if (rank := rank_of(piece[left : left + 2])) is not None:
                heap.append((rank << bits | left) << bits | left + 2)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            stop, left = entry & mask, entry >> bits & mask
            middle = ends[left]
            if not middle or middle >= stop or ends[middle] != stop:
                continue  # a neighbour was merged meanwhile
            ends[left], ends[middle], before[stop] = stop, 0, left
            if stop < size and (rank := rank_of(piece[left : ends[stop]])) is not None:
                heappush(heap, (rank << bits | left) << bits | ends[stop])
            if left and (rank := rank_of(piece[before[left] : stop])) is not None:
                heappush(heap, (rank << bits | before[left]) << bits | stop)
        ranks = self.ranks
        found, at = [], 0
        while at < size:
            found.append(ranks[piece[at : ends[at]]])
            at = ends[at]
        return found

    def encode(self, column: pa.Array) -> pa.Array:
        """The token ids of each text; a null text is empty."""
        data, bounds = text_bytes(column)
        if not len(data):
            return pa.array([[]] * len(column), pa.list_(pa.int32()))
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        texts = np.searchsorted(letters, bounds)
        starts = letters[pretoken_starts(points, texts[:-1][np.diff(bounds) > 0], self.classes)]
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        place = self.vocabulary.find(hashes)
        missed = np.flatnonzero(place < 0)
        codes, kinds = pd.factorize(hashes[missed])
        first = np.empty(len(kinds), dtype=np.int64)
        first[codes[::-1]] = missed[::-1]
        known, pieces, raw = self.merged, [], data.tobytes()
        for key, start, end in zip(kinds.tolist(), starts[first].tolist(), ends[first].tolist()):
            ids = known.get(key)
            if ids is None:
                ids = self.merge(raw[start:end])
                ids = pack(f"{len(ids)}i", *ids)
                if len(known) < REMEMBERED:
                    known[key] = ids
            pieces.append(ids)
        # One pool holds the vocabulary's ids, then those of the merged pre-tokens.
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
        pool = np.concatenate([self.ids, np.frombuffer(b"".join(pieces), dtype=np.int32)])
        source, count = place.copy(), np.ones(len(place), dtype=np.int64)
        source[missed], count[missed] = (len(self.ids) + np.cumsum(sizes) - sizes)[codes], sizes[codes]
        total = np.append(0, np.cumsum(count))
        ids = pool[np.repeat(source - total[:-1], count) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, bounds)], pa.int32()), pa.array(ids))

    def decode(self, column: pa.Array) -> pa.Array:
        """The bytes of each list of ids; a null list is empty."""
        lists = column.fill_null([])
        bounds = np.asarray(lists.offsets)
        ids = np.asarray(lists.values)[bounds[0] : bounds[-1]]
        lengths = self.lengths[ids]
        total = np.append(0, np.cumsum(lengths))
        data = self.data[np.repeat(self.starts[ids] - total[:-1], lengths) + np.arange(total[-1])]
        offsets = pa.py_buffer(total[bounds - bounds[0]].astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, offsets, pa.py_buffer(data)])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"merged": {}}


def encode(documents: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "ids") -> DataFrame:
    """The documents with the token ids of each whole text in the column `ids`, which replaces one of that name.

    Each pre-token is encoded by itself, special tokens count as ordinary text, and a null or empty text has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return _with_columns(documents, text, {ids: "array<int>"}, lambda column: [shared.value.encode(column)])


def decode(documents: DataFrame, tokenizer: Tokenizer, ids: str = "ids", data: str = "data") -> DataFrame:
    """The documents with the bytes that each list of ids stands for in the column `data`; a null list gives none."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return _with_columns(documents, ids, {data: "binary"}, lambda column: [shared.value.decode(column)])


def encode_and_decode(documents: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "ids", data: str = "data") -> DataFrame:
    """`encode`, then `decode` of its ids, in one pass: a task needs one Python worker with the vocabulary instead of two.

    `data` may name the text column, whose place the decoded bytes then take.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def both(column: pa.Array) -> list[pa.Array]:
        found = shared.value.encode(column)
        return [found, shared.value.decode(found)]

    return _with_columns(documents, text, {ids: "array<int>", data: "binary"}, both)


def _with_columns(documents: DataFrame, source: str, targets: dict[str, str], compute) -> DataFrame:
    kept = [name for name in documents.columns if name not in targets]
    fields = [f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in kept] + [f"`{name}` {kind}" for name, kind in targets.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, source, SLICE)):
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *compute(part.column(source))], [*kept, *targets])

    return documents.mapInArrow(run, ", ".join(fields))
