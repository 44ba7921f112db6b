"""Language identification by rank-order n-gram profiles.

A profile ranks the most frequent runs of one to three letters, with word ends, of a text or
a language. A text has the language whose ranks are the least out of place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.samples import labelled_sample, remainder
from candela.llm.wordhash import mix, slices, text_bytes

PROFILE_LENGTH = 300
# Unless told otherwise, profiles are learned from about this many texts of each language.
TEXTS_PER_LANGUAGE = 1000
UNKNOWN = "und"
# Short texts score less evenly, so beginnings of this many characters count for the least accepted score too.
SHORT = 10
# The least accepted score, as a share of what 99 of 100 texts in a known language reach.
MARGIN = 0.8


def small_letters() -> np.ndarray:
    """For every code point its small letter, and 0 for all that is no letter."""
    found = np.zeros(0x110000 + 1, dtype=np.uint32)
    for run in regex.finditer(r"\p{L}+", "".join(map(chr, range(0xD800)))):
        found[run.start() : run.end()] = [ord(x.lower()[0]) for x in run.group()]
    above = "".join(map(chr, range(0xE000, 0x110000)))
    for run in regex.finditer(r"\p{L}+", above):
        found[0xE000 + run.start() : 0xE000 + run.end()] = [ord(x.lower()[0]) for x in run.group()]
    return found


def gram_codes(column: pa.Array, letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, a code of every run of one to three letters; a word's ends count as a letter."""
    data, bounds = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    texts = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), bounds)
    small = letters[points]
    small = np.append(small, np.zeros(2, dtype=np.uint32)).astype(np.uint64)
    one, two, three = small[:-2], small[1:-1], small[2:]
    pairs = one << np.uint64(21) | two
    codes = [mix(x)[:].astype(np.uint32) for x in (one, pairs | np.uint64(1 << 62), pairs << np.uint64(21) | three)]
    # A run of word ends, and a run with a word end inside, says nothing.
    valid = [one > 0, (one | two) > 0, (two > 0) & ((one | three) > 0)]
    for start, end in zip(texts[:-1].tolist(), texts[1:].tolist()):
        own = [code[start : max(start, end - n)][use[start : max(start, end - n)]] for n, (code, use) in enumerate(zip(codes, valid))]
        yield np.concatenate(own) if own[0].any() else np.zeros(0, dtype=np.uint32)


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes and how often each occurs."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    return codes[first], np.diff(first, append=len(codes))


def ranked(codes: np.ndarray, length: int) -> np.ndarray:
    """The most frequent codes in order; ties go to the smaller code."""
    values, times = counted(codes)
    order = values.astype(np.int64) - (times.astype(np.int64) << 32)
    if len(order) > length:
        order = np.partition(order, length)[:length]
    return np.sort(order) & 0xFFFFFFFF


@dataclass
class Profiles:
    """Ranks of each language's most frequent letter runs: a row for a run, a column for a language."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    letters: np.ndarray

    def nearest(self, codes: np.ndarray) -> tuple[str, float]:
        """The language with the least out-of-place distance, and one minus its share of the largest distance."""
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        own = ranked(codes, PROFILE_LENGTH)
        at = np.searchsorted(self.codes, own)
        known = self.codes[at] == own
        moved = np.abs(self.ranks[at] - np.arange(len(own))[:, None])
        distance = np.where(known[:, None], np.minimum(moved, PROFILE_LENGTH), PROFILE_LENGTH).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (PROFILE_LENGTH * len(own))


def learn_profiles(labelled: DataFrame, per_language: int | None = TEXTS_PER_LANGUAGE) -> Profiles:
    """Learn a profile for each value of `lang` from whole texts: about `per_language` of each, or all with None.

    `labelled` has doc_id, text and lang. Rows without text or language teach nothing.
    """
    letters = small_letters()
    shared = labelled.sparkSession.sparkContext.broadcast(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            found = defaultdict(list)
            for lang, codes in zip(part.column("lang").to_pylist(), gram_codes(part.column("text"), shared.value)):
                if len(codes):
                    found[lang].append(codes)
            for lang, several in found.items():
                values, times = counted(np.concatenate(several))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(times)],
                    ["lang", "code", "times"],
                )

    texts = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    if per_language is not None:
        texts = labelled_sample(texts, "lang", per_language)
    counts = texts.select("lang", "text").mapInArrow(count, "lang string, code long, times long")
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "code")
    top = (
        counts.groupBy("lang", "code").agg(F.sum("times").alias("times"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_LENGTH)
        .select("lang", "code", "place").toPandas()  # PROFILE_LENGTH rows for each language
    )
    languages = sorted(top["lang"].unique())
    codes = np.unique(top["code"].to_numpy(np.int64))
    ranks = np.full((len(codes) + 1, len(languages)), 2 * PROFILE_LENGTH, dtype=np.int64)
    column = {lang: i for i, lang in enumerate(languages)}
    ranks[np.searchsorted(codes, top["code"]), top["lang"].map(column)] = top["place"] - 1
    return Profiles(languages, np.append(codes, 1 << 62), ranks, letters)


def identify(documents: DataFrame, profiles: Profiles, language: str = "lang_pred", fit: str = "score") -> DataFrame:
    """The documents with a language and a score (0 to 1, how well the text fits the language's profile) in these columns.

    A text that is null or has no letter gets `und` and 0. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)
    kept = [name for name in documents.columns if name not in (language, fit)]
    fields = [f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in (part for batch in batches for part in slices(batch)):
            found = [model.nearest(codes) for codes in gram_codes(part.column("text"), model.letters)]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *columns], [*kept, language, fit])

    return documents.mapInArrow(run, ", ".join([*fields, f"`{language}` string", f"`{fit}` double"]))


def least_score(labelled: DataFrame) -> float:
    """The least score of a text in a known language, from all labelled texts that the profiles have not seen; 0 without any.

    One text in eight is kept from the profiles for this. Scores count to four decimals, so that few different ones are held.
    """
    unseen = F.coalesce(remainder("doc_id", 8) == 5, F.lit(False))
    profiles = learn_profiles(labelled.where(~unseen), None)
    texts = labelled.where(unseen & F.col("lang").isin(profiles.languages)).select(F.explode(F.array("text", F.substring("text", 1, SHORT))).alias("text"))
    usual = identify(texts, profiles).where(F.col("lang_pred") != UNKNOWN).agg(F.percentile(F.round("score", 4), 0.01)).first()[0]
    return MARGIN * (usual or 0.0)


def in_known_language(documents: DataFrame, profiles: Profiles, least: float = 0.0) -> DataFrame:
    """The documents whose text has letters and fits a learned language with at least this score; the columns stay as they are.

    Without any learned language no text can be judged, and all documents stay.
    """
    if not profiles.languages:
        return documents
    language, fit = (name + "_" * max(map(len, documents.columns)) for name in ("language", "fit"))  # longer than any other name
    found = identify(documents, profiles, language, fit)
    return found.where((F.col(language) != UNKNOWN) & (F.col(fit) > 0) & (F.col(fit) >= least)).select(*(F.col(f"`{name}`") for name in documents.columns))
