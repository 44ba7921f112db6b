"""Periodic runs of words: stretches of a text in which the same words repeat again and again.

The suffixes of each text are sorted by their words. Classes of suffixes that begin alike are united by decreasing length
of the common beginning. A class keeps its positions in order: when two positions become neighbours, and lie no
further apart than their common beginning is long, a run begins at the first of them, with their distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.wordhash import slices, span_hashes, text_bytes, word_spans

# A run has at least so many words, and repeats its period so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The positions in the order of their suffixes, and ranks by the first 1, 2, 4, ... codes.

    Two ranks are equal only if so many codes are. The last code of each text must occur nowhere else.
    """
    order = np.argsort(codes, kind="stable")
    changed = np.diff(codes[order], prepend=-1) != 0
    begins = np.flatnonzero(changed)[np.cumsum(changed) - 1]
    ranks = np.empty(len(codes), dtype=np.int32)
    ranks[order] = begins
    levels, step = [ranks], 1
    slots = np.arange(len(codes))
    while True:
        # Only suffixes that share their rank with a neighbour are still to be sorted.
        own = ranks[order[slots]]
        tied = np.diff(own, append=-1) == 0
        tied[1:] |= own[1:] == own[:-1]
        slots = slots[tied]
        if not len(slots):
            return order, levels
        places = order[slots]
        keys = ranks[places].astype(np.int64) << 32 | ranks[places + step]
        turn = np.argsort(keys)
        order[slots] = places[turn]
        changed = np.diff(keys[turn], prepend=-1) != 0
        ranks = ranks.copy()
        ranks[order[slots]] = slots[np.flatnonzero(changed)[np.cumsum(changed) - 1]]
        levels.append(ranks)
        step *= 2


def common_lengths(order: np.ndarray, levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where suffixes next to each other in the order begin with `least` equal codes or more, and with how many."""
    level = min(least.bit_length() - 1, len(levels) - 1)
    at = np.flatnonzero(levels[level][order[1:]] == levels[level][order[:-1]]) + 1
    left, right, length = order[at - 1], order[at], np.zeros(len(at), dtype=np.int64)
    for number in range(len(levels) - 1, -1, -1):
        length += (levels[number][left + length] == levels[number][right + length]).astype(np.int64) << number
    return at[length >= least], length[length >= least]


def neighbouring_positions(order: np.ndarray, at: np.ndarray, lengths: np.ndarray, words: int, times: int) -> Iterator[tuple[int, int, int]]:
    """Unite suffix classes by decreasing common length, and give each new pair of neighbours that starts a run.

    A pair is its two positions and their common length.
    """
    places = order.tolist()
    above: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def root(slot: int) -> int:
        while (up := above.get(slot, slot)) != slot:
            above[slot] = slot = above.get(up, up)
        return slot

    by_length = np.argsort(-lengths, kind="stable")
    for slot, length in zip(at[by_length].tolist(), lengths[by_length].tolist()):
        small, large = root(slot - 1), root(slot)
        few, many = members.pop(small, None) or [places[small]], members.pop(large, None) or [places[large]]
        if len(few) > len(many):
            small, large, few, many = large, small, many, few
        above[small], members[large] = large, many
        for place in few:
            insort(many, place)
        own = set(few)
        for place in few:
            here = bisect_left(many, place)
            for one, other in ((here - 1, here), (here, here + 1)):
                if one >= 0 and other < len(many):
                    first, second = many[one], many[other]
                    apart = second - first
                    if (times - 1) * apart <= length and apart + length >= words and not (first in own and second in own):
                        yield first, second, length


def find_runs(codes: np.ndarray, words: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """Start, length and period of every run, by start and then period. The last code of each text must be unique."""
    least = min(max(words - period, (times - 1) * period) for period in range(1, words + 1))
    order, levels = sorted_suffixes(codes)
    at, lengths = common_lengths(order, levels, max(least, 1))
    found = np.array(list(neighbouring_positions(order, at, lengths, words, times)), dtype=np.int64).reshape(-1, 3)
    first, second, length = found.T
    # A pair behind the first position of its run has equal words before it.
    begins = codes[first - 1] != codes[second - 1]
    runs = np.column_stack([first, second - first + length, second - first])[begins]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The words from `starts` to `ends` as texts, joined by one space."""
    sizes = ends - starts + 1
    total = np.append(0, np.cumsum(sizes))
    joined = np.append(data, np.uint8(32))[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
    joined[total[1:] - 1] = 32
    bounds = total[np.searchsorted(owner, np.arange(texts + 1))]
    # The space behind a text's last word goes.
    last = np.zeros(len(joined), dtype=bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    bounds = bounds - np.append(0, np.cumsum(np.diff(bounds) > 0))
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(joined[~last])])


def _described(column: pa.Array, words: int, times: int) -> tuple[pa.Array, pa.Array]:
    data, bounds = text_bytes(column)
    starts, ends, first = word_spans(data, bounds)
    texts = len(column)
    owner = np.repeat(np.arange(texts), np.diff(first))
    # Equal words of different texts get different codes, and behind each text stands a code of its own.
    hashes, _ = pd.factorize(span_hashes(data, starts, ends))
    codes, _ = pd.factorize(hashes.astype(np.int64) * texts + owner)
    places = np.arange(len(codes)) + owner
    padded = np.arange(len(codes) + texts, dtype=np.int64) + len(codes)
    padded[places] = codes
    runs = find_runs(padded, words, times)
    text = np.searchsorted(first[1:] + np.arange(texts), runs[:, 0])
    covered = np.zeros(len(padded) + 1, dtype=np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(covered)[places] == 0
    columns = [pa.array(x) for x in (runs[:, 0] - (first[:-1] + np.arange(texts))[text], runs[:, 1], runs[:, 2])]
    found = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    )
    return found, _collapsed(data, starts[kept], ends[kept], owner[kept], texts)


def periodic_runs(documents: DataFrame, words: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """The documents with the columns `runs` and `collapsed`, which replace any of these names.

    A run is a stretch of consecutive words, given by `start` (from 0), `length` and `period`: words that lie a period
    apart are equal, no smaller period fits, and no neighbouring word extends it. It has at least `words` words and repeats
    its period `times` times (2 or more). Runs are sorted by start, then period. `collapsed` is the text, its words joined by one
    space, with only the first period of each run. Words are separated by ASCII white space. A null text has no words.
    """
    kept = [name for name in documents.columns if name not in ("runs", "collapsed")]
    fields = [f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *_described(part.column("text"), words, times)], [*kept, "runs", "collapsed"])

    return documents.mapInArrow(run, ", ".join([*fields, "runs array<struct<start:long,length:long,period:long>>", "collapsed string"]))


def strongest_runs(documents: DataFrame) -> DataFrame:
    """For each document its number of runs, the run that repeats most often, and digests of all runs and the collapsed text.

    Of runs that repeat equally often the first counts, then the shortest period. `exponent_milli` is a thousand times
    length by period, rounded down.
    """
    best = F.array_min(F.transform("runs", lambda x: F.struct((-x["length"] / x["period"]).alias("times"), x["start"], x["period"], x["length"])))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    found = periodic_runs(documents.select("doc_id", "text")).drop("text")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
