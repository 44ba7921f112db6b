"""Repeated three-line passages, against a plain loop over documents made up here."""

from __future__ import annotations

import random

from candela.llm.line_windows import drop_repeated_passages

SCHEMA = "doc_id long, text string, key_hash string"


def by_loop(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    seen, covered = set(), {}
    for doc, text in sorted(rows):
        lines = [line.rstrip(" ") for line in (text or "").split("\n")]
        for at in range(max(len(lines) - 2, 1)):
            window = tuple(lines[at : at + 3])
            if any(window):
                if window in seen:
                    covered.setdefault(doc, set()).update(range(at, min(at + 3, len(lines))))
                seen.add(window)
    return {
        doc: text if doc not in covered else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in covered[doc])
        for doc, text in rows
    }


def test_random_lines_match_a_loop(spark):
    chance = random.Random(3)
    rows = [(doc, "\n".join(chance.choices(["a", "b ", "", "c", "d\td", "é"], k=chance.randint(0, 12)))) for doc in range(200)]
    rows += [(200, "\n".join(["same"] * 5000)), (201, ""), (202, "one line")]
    found = drop_repeated_passages(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect()
    assert {row.doc_id: row.text for row in found} == by_loop(rows)
    assert all(row.n_lines == dict(rows)[row.doc_id].count("\n") + 1 for row in found)
    assert all((row.n_removed > 0) == (row.text != dict(rows)[row.doc_id]) for row in found)


def test_nulls_repeated_rows_and_empty_tables(spark):
    text = "x\ny\nz"
    rows = [(None, text, None), (1, None, "k"), (2, text, "k"), (2, text, "k"), (3, text + "\nend", None)]
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(row.doc_id), str(row.text), row.n_removed) for row in found) == [
        ("1", "None", 0), ("2", "", 3), ("2", "", 3), ("3", "end", 3), ("None", text, 0),
    ]
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_lines_and_short_texts(spark):
    # Made-up paragraphs: without any sentence end, of two sentences, and two lines of 25 words.
    endless = " ".join(f"w{n}" for n in range(50))
    two = " ".join(f"a{n}" for n in range(45)) + ". " + " ".join(f"b{n}" for n in range(9)) + "."
    pair = " ".join(f"c{n}" for n in range(25)) + "\n" + " ".join(f"d{n}" for n in range(25))
    said = [" ".join(f"s{k}x{n}" for n in range(9)) + ". " for k in range(6)]
    rows = [(n, f"start {n}\n{long}\nend {n}", "x") for n, long in enumerate([endless, endless, two, two, pair, pair])]
    rows += [(6, endless, "x"), (7, "short text", "x"), (8, "short text", "x"), (9, "".join(said), "x"), (10, " Only here. " + "".join(said[:5]) + "own " * 30, "x")]
    found = {row.doc_id: row for row in drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[n].text == rows[n][1] and found[n].n_removed == 0 for n in (0, 2, 4, 7, 9))
    assert [found[n].text for n in (1, 3, 5, 6, 8)] == ["start 1\nend 1", "start 3\nend 3", "start 5\nend 5", "", ""]
    assert [found[n].n_removed for n in (1, 3, 5, 6, 8)] == [1, 1, 2, 1, 1]
    assert found[10].text.startswith(" Only here. ") and "s3x1 " not in found[10].text and found[10].text.endswith("own " * 30)
