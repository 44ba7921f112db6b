"""A toxicity model: a bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word's input is a vector for the word plus vectors for its runs of characters, so
that unseen forms of a word are still understood. A text's score comes from its most toxic window. All
overlapping windows of the whole text are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.compression import fit_logistic
from candela.llm.samples import bounded_texts, labelled_sample
from candela.llm.wordhash import SMALL_VALUE, slices, span_hashes, text_bytes, word_spans

# Words in a window, and from one window to the next.
WINDOW, STEP = 16, 12
INPUTS, HIDDEN = 8, 8
WORD_ROWS, RUN_ROWS = 1 << 16, 1 << 14
# Bytes in a run of characters.
RUN = 4
# About so many texts of each label are learned from.
TEXTS_PER_LABEL = 2000
EPOCHS, BATCH, RATE = 8, 256, 0.01
# Windows scored at once, which bounds the working memory.
TOGETHER = 10_000

# Everything but ASCII letters, digits and bytes of other letters stands between words.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Words:
    """The words of some texts: for each its distinct word, and for each distinct word its table rows."""

    codes: np.ndarray
    first: np.ndarray
    rows: np.ndarray
    runs: np.ndarray
    run_counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, bounds = text_bytes(column)
        starts, ends, first = word_spans(data, bounds, _BETWEEN)
        codes, distinct = pd.factorize(span_hashes(data, starts, ends, SMALL_VALUE))
        at = np.empty(len(distinct), dtype=np.int64)
        at[codes[::-1]] = np.arange(len(codes))[::-1]
        counts = np.maximum(ends[at] - starts[at] - RUN + 1, 0)
        places = np.repeat(starts[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        runs = span_hashes(data, places, places + RUN, SMALL_VALUE)
        return cls(codes, first, (distinct % WORD_ROWS).astype(np.int64), (runs % RUN_ROWS).astype(np.int64), counts)

    def only(self, windows: np.ndarray) -> tuple[Words, np.ndarray]:
        """The distinct words that these windows use, and the windows with their numbers."""
        used, renumbered = np.unique(np.append(windows, len(self.rows)), return_inverse=True)
        used, begins = used[:-1], np.cumsum(self.run_counts) - self.run_counts
        counts = self.run_counts[used]
        places = np.repeat(begins[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return Words(self.codes[:0], self.first[:1], self.rows[used], self.runs[places], counts), renumbered[:-1].reshape(windows.shape)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window of each text its distinct words, filled up with the number after the last, and its text."""
        sizes = np.diff(self.first)
        counts = np.maximum(-(-(sizes - WINDOW + STEP) // STEP), 1)
        text = np.repeat(np.arange(len(sizes)), counts)
        start = self.first[:-1][text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        places = start[:, None] + np.arange(WINDOW)
        padded = np.append(self.codes, np.full(WINDOW, len(self.rows)))
        return np.where(places < self.first[1:][text][:, None], padded[np.minimum(places, len(self.codes))], len(self.rows)), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The weights, by name. `forward` and `backward` handle a table of words and windows of its rows."""

    def __init__(self, seed: int = 1):
        chance = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return (scale * chance.standard_normal(shape)).astype(np.float32)

        self.weights = {"word": start(WORD_ROWS, INPUTS, scale=0.05), "run": start(RUN_ROWS, INPUTS, scale=0.05)}
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way} in": start(INPUTS, 3 * HIDDEN, scale=0.5), f"{way} bias": np.zeros(3 * HIDDEN, dtype=np.float32),
                f"{way} state": start(HIDDEN, 3 * HIDDEN, scale=0.3),
            }
        self.weights |= {"focus": start(2 * HIDDEN, scale=0.5), "out": start(2 * HIDDEN, scale=0.5), "level": np.zeros(1, dtype=np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """The input vector of each distinct word."""
        sums = np.zeros((len(words.rows), INPUTS), dtype=np.float32)
        some = words.run_counts > 0
        if some.any():
            begins = (np.cumsum(words.run_counts) - words.run_counts)[some]
            sums[some] = np.add.reduceat(self.weights["run"][words.runs], begins, axis=0) / words.run_counts[some, None]
        return self.weights["word"][words.rows] + sums

    def _read(self, way: str, inputs: np.ndarray, windows: np.ndarray, steps: range, keep: list | None) -> np.ndarray:
        """The states after each word, in one direction. Missing words leave the state as it is."""
        ahead = inputs @ self.weights[f"{way} in"] + self.weights[f"{way} bias"]
        missing = np.zeros((1, 3 * HIDDEN), dtype=np.float32)
        missing[:, :HIDDEN] = 30
        ahead, recurrent = np.concatenate([ahead, missing]), self.weights[f"{way} state"]
        states = np.zeros((WINDOW, len(windows), HIDDEN), dtype=np.float32)
        state = states[0]
        for step in steps:
            given, own = ahead[windows[:, step]], state @ recurrent
            gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((step, state, hold, reset, new, own[:, 2 * HIDDEN :]))
            state = new + hold * (state - new)
            states[step] = state
        return states

    def forward(self, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The log-odds of each window."""
        kept = {way: [] if keep is not None else None for way in ("ahead", "back")}
        states = np.concatenate([
            self._read("ahead", inputs, windows, range(WINDOW), kept["ahead"]),
            self._read("back", inputs, windows, range(WINDOW - 1, -1, -1), kept["back"]),
        ], axis=2)
        focus = np.where(windows.T < len(inputs), states @ self.weights["focus"], -30)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        if keep is not None:
            keep.update(states=states, focus=focus, pooled=pooled, read=kept)
        return pooled @ self.weights["out"] + self.weights["level"]

    def backward(self, words: Words, inputs: np.ndarray, windows: np.ndarray, kept: dict, slope: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of every weight, from the slope of the loss by the log-odds."""
        w, states, focus = self.weights, kept["states"], kept["focus"]
        pooled = slope[:, None] * w["out"]
        by_focus = np.einsum("nh,tnh->tn", pooled, states)
        by_focus = focus * (by_focus - (focus * by_focus).sum(axis=0))
        by_state = focus[:, :, None] * pooled + by_focus[:, :, None] * w["focus"]
        found = {"out": kept["pooled"].T @ slope, "level": slope.sum(keepdims=True), "focus": np.einsum("tn,tnh->h", by_focus, states)}
        by_input = np.zeros((len(inputs) + 1, INPUTS), dtype=np.float32)
        known = np.concatenate([inputs, np.zeros((1, INPUTS), dtype=np.float32)])
        for way, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            grown = {name: np.zeros_like(w[f"{way} {name}"]) for name in ("in", "bias", "state")}
            carried = np.zeros((len(windows), HIDDEN), dtype=np.float32)
            for step, before, hold, reset, new, own in reversed(kept["read"][way]):
                change = by_state[step][:, part] + carried
                by_new = change * (1 - hold) * (1 - new * new)
                by_hold = change * (before - new) * hold * (1 - hold)
                by_reset = by_new * own * reset * (1 - reset)
                given = np.concatenate([by_hold, by_reset, by_new], axis=1)
                recurrent = np.concatenate([by_hold, by_reset, by_new * reset], axis=1)
                grown["state"] += before.T @ recurrent
                carried = change * hold + recurrent @ w[f"{way} state"].T
                given[windows[:, step] == len(inputs)] = 0
                grown["in"] += known[windows[:, step]].T @ given
                grown["bias"] += given.sum(axis=0)
                np.add.at(by_input, windows[:, step], given @ w[f"{way} in"].T)
            found |= {f"{way} {name}": value for name, value in grown.items()}
        by_word, by_run = np.zeros_like(w["word"]), np.zeros_like(w["run"])
        np.add.at(by_word, words.rows, by_input[:-1])
        owner = np.repeat(np.arange(len(inputs)), words.run_counts)
        np.add.at(by_run, words.runs, by_input[owner] / words.run_counts[owner][:, None])
        return found | {"word": by_word, "run": by_run}


def _scores(network: Network, words: Words, windows: np.ndarray) -> np.ndarray:
    """The log-odds of all windows, some thousands at a time."""
    inputs = network.inputs(words)
    parts = [network.forward(inputs, windows[at : at + TOGETHER]) for at in range(0, len(windows), TOGETHER)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.float32)


def _best(scores: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The number of each text's window with the highest score."""
    order = np.lexsort((scores, text))
    return order[np.append(np.flatnonzero(np.diff(text[order])), len(order) - 1)]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> Network:
    """Fit a network to texts of which only the whole is labelled.

    A toxic text teaches by its most toxic window, at first by how much more often its words stand in toxic texts,
    later by the network itself. Clean texts teach by their most toxic window and by random ones.
    """
    network, words, chance = Network(seed), Words.of(texts), np.random.default_rng(seed)
    windows, text = words.windows()
    # Smoothed log-odds of each word by the texts that hold it.
    pairs = np.unique(np.stack([words.codes, np.repeat(np.arange(len(texts)), np.diff(words.first))], axis=1), axis=0)
    toxic, clean = (np.bincount(pairs[labels[pairs[:, 1]] == side, 0], minlength=len(words.rows)) for side in (1, 0))
    odds = np.log((toxic + 2) / (labels.sum() + 4)) - np.log((clean + 2) / ((1 - labels).sum() + 4))
    network.weights["word"][words.rows, 0] = np.clip(odds, -1, 3)
    scores = np.append(odds, 0)[windows].max(axis=1)
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in network.weights.items()}
    turn = 0
    for epoch in range(EPOCHS):
        if epoch > 2:
            scores = _scores(network, words, windows)
        best = _best(scores, text)
        clean_windows = np.flatnonzero(labels[text] == 0)
        more = chance.choice(clean_windows, min(len(clean_windows), 2 * len(texts))) if len(clean_windows) else clean_windows
        chosen = chance.permutation(np.concatenate([best, more]))
        for start in range(0, len(chosen), BATCH):
            part, own = words.only(windows[chosen[start : start + BATCH]])
            kept, inputs = {}, network.inputs(part)
            wanted = labels[text[chosen[start : start + BATCH]]]
            slope = (_sigmoid(network.forward(inputs, own, kept)) - wanted).astype(np.float32) / len(own)
            turn += 1
            for name, grown in network.backward(part, inputs, own, kept, slope).items():
                mean, square = moments[name]
                mean += 0.1 * (grown - mean)
                square += 0.001 * (grown * grown - square)
                network.weights[name] -= RATE * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return network


def window_features(network: Network, texts: pa.Array) -> np.ndarray:
    """For each text the log-odds of its most toxic window, and the logarithm of its number of windows."""
    words = Words.of(texts)
    windows, text = words.windows()
    scores = _scores(network, words, windows)
    return np.column_stack([scores[_best(scores, text)], np.log(np.bincount(text))])


@dataclass
class ToxicityModel:
    network: Network
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        x = np.column_stack([window_features(self.network, texts), np.ones(len(texts))])
        return _sigmoid(np.clip(x @ self.weights, -30, 30))


def learn_toxicity(labelled: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Learn from rows of doc_id, text and label (1 toxic, 0 clean), by a bounded sample of each label.

    Three quarters train the network, the rest calibrates its scores. Rows without label are left out.
    """
    sample = bounded_texts(labelled_sample(labelled.select("doc_id", "text", "label"), "label", per_label))
    rows = sample.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(4))).orderBy("doc_id", "text").toArrow().to_pandas()
    model = ToxicityModel(Network(), np.zeros(3))
    if len(rows):
        fit = rows[rows.part > 0] if (rows.part > 0).any() else rows
        rest = rows[rows.part == 0] if (rows.part == 0).any() else rows
        model.network = train(pa.array(fit.text, pa.string()), fit.label.to_numpy(np.int64))
        model.weights = fit_logistic(window_features(model.network, pa.array(rest.text, pa.string())), rest.label.to_numpy(float))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every whole text; null texts are scored as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.score(part.column("text")), pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
