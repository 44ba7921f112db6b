"""Snapshot collapse and rendering of conversations made up for these tests."""

from __future__ import annotations

import random

from candela.llm.chat import render_conversations

SCHEMA = "conv_id long, turn long, role string, text string, copies string"


def test_only_the_longest_logs_stay(spark):
    chance = random.Random(5)
    logs = {}
    for conv in range(60):
        base = list(logs.values())[chance.randrange(len(logs))] if logs and chance.random() < 0.7 else []
        logs[conv] = base[: chance.randint(0, len(base))] + [chance.choice("ab") for _ in range(chance.randint(0, 2))] or ["a"]
    rows = [(conv, turn, "user", text, "x") for conv, turns in logs.items() for turn, text in enumerate(turns)]
    found = render_conversations(spark.createDataFrame(rows + rows[::3], SCHEMA), ("", ":", ";")).collect()
    want = {
        conv: "".join(f"user:{text};" for text in turns)
        for conv, turns in logs.items()
        if not any(other[: len(turns)] == turns and (len(other) > len(turns) or number < conv) for number, other in logs.items() if number != conv)
    }
    assert {row.conv_id: row.text for row in found} == want
    assert {row.conv_id: row.copies for row in found} == {conv: list(logs.values()).count(logs[conv]) for conv in want}


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, "user", None, None), (1, 0, None, "hi", None), (1, 0, "user", "ho", None), (None, 0, "user", "alone", None)]
    found = {row.conv_id: row.text for row in render_conversations(spark.createDataFrame(rows, SCHEMA), ("", ":", ";")).collect()}
    assert found == {1: "unknown:hi;user:ho;user:;", None: "user:alone;"}
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
