"""Periodic runs against a search of every period, on random words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from candela.llm.periodic_runs import find_runs, periodic_runs, strongest_runs

SCHEMA = "doc_id long, text string, runs string, start int"


def every_run(own: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found, size = [], len(own)
    for period in range(1, size // times + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and own[end] == own[end + period]:
                end += 1
            length, part = end - start + period, own[start : end + period]
            smaller = any(part[shift:] == part[:-shift] for shift in range(1, period))
            if end > start and length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(chance: random.Random) -> list[str]:
    own = []
    while len(own) < chance.randint(0, 80):
        part = chance.choices("abc", k=chance.randint(1, 6))
        own += part * chance.choice([1, 1, 2, 4, 5, 9])
    return own


@pytest.mark.parametrize("least, times", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_a_search_of_every_period(least, times):
    chance = random.Random(times)
    for _ in range(400):
        own = made_up(chance)
        codes = np.array(["abc".index(x) for x in own] + [3])
        assert [tuple(run) for run in find_runs(codes, least, times).tolist()] == every_run(own, least, times), own


def test_documents_keep_only_the_first_period_of_a_run(spark):
    chance = random.Random(8)
    texts = [made_up(chance) for _ in range(300)] + [["x"] * 30_000, list("ab") * 20_000]
    rows = [(n, "\t".join(words) + "\n", "x", 1) for n, words in enumerate(texts)]
    odd = [(900, None, None, None), (901, "", None, None), (902, " \n", None, None), (None, "a a a a a a b", None, None)]
    documents = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    found = {row.doc_id: row for row in periodic_runs(documents).collect()}
    for n, words in enumerate(texts[:300]):
        runs = every_run(words, 6, 4)
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert [tuple(run) for run in found[n].runs] == runs
        assert found[n].collapsed == " ".join(word for place, word in enumerate(words) if place not in gone)
    assert [tuple(x) for x in found[300].runs] == [(0, 30_000, 1)] and found[300].collapsed == "x"
    assert [tuple(x) for x in found[301].runs] == [(0, 40_000, 2)] and found[301].collapsed == "a b"
    assert all(found[n].runs == [] and found[n].collapsed == "" for n in (900, 901, 902))
    assert found[None].collapsed == "a b"
    assert periodic_runs(documents).count() == len(rows) + 7


def test_strongest_run_is_the_most_repeated_then_the_first(spark):
    rows = [(1, "a b a b a b a b c c c c c c d d d d d d", None, None), (2, "nothing repeats here", None, None)]
    found = {row.doc_id: row for row in strongest_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1][1:6] == (3, 8, 6, 1, 6000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert strongest_runs(spark.createDataFrame([], SCHEMA)).count() == 0
