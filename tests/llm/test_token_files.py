"""Token files against the tokenizer applied to each whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from candela.llm import token_files
from candela.session import scratch_path

SCHEMA = "doc_id long, text string, start string, tokens int"


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def test_files_hold_the_ids_of_each_text_in_order(spark, definition):
    chance = random.Random(2)
    parts = ["'s", "The", "word", " ", "\n", "\t", " ", "é", "é", "́", "Σ", "12", "中文", "😀", "<|endoftext|>", "!?", "unbelievable"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 30))) for _ in range(400)] + ["long text " * 40_000]
    rows = [(3 * n, text, "x", None) for n, text in enumerate(texts)]
    odd = [(None, "no id", None, 1), (1, None, None, 1), (2, "", None, 1), (3, "same id", None, 1), (3, "same id", None, 1)]
    folder = token_files.write_token_files(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), definition, scratch_path(spark, "tokens"), 7)
    found = token_files.read_token_files(spark, folder).collect()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    own = sorted((-1 if row[0] is None else row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 7]) for row in rows + odd)
    read = sorted((-1 if row.doc_id is None else row.doc_id, np.frombuffer(row.tokens, "<u4").tolist()) for row in found)
    assert read == own
    # The documents follow each other without gaps, by ascending doc_id.
    ordered = sorted(found, key=lambda row: row.start)
    assert [row.start for row in ordered] == [0, *np.cumsum([row.n_tokens for row in ordered])[:-1]]
    ids = [-1 if row.doc_id is None else row.doc_id for row in ordered]
    assert ids == sorted(ids)


def test_files_of_a_repeated_run_do_not_count(spark, definition):
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame([(1, "a b", "", 0)], SCHEMA), definition, folder)
    files, path = token_files.file_system(folder)
    with files.open_output_stream(f"{path}/data/000000-lost.tokens") as lost:
        lost.write(b"\x01\x00")
    assert [(row.doc_id, row.n_tokens) for row in token_files.read_token_files(spark, folder).collect()] == [(1, 2)]


def test_no_documents(spark, definition):
    folder = token_files.write_token_files(spark.createDataFrame([], SCHEMA), definition, scratch_path(spark, "tokens"))
    assert token_files.read_token_files(spark, folder).count() == 0
