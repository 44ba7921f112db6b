"""The text operators against brute force, round trips and held-out labels, on documents made up here."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from candela.llm import bpe, compression, language, mixture, set_join, spot_signatures, toxicity
from candela.llm.wordhash import mix
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [(None, "no id", None, None, None, None), (900, None, None, None, None, None), (901, "", "en", "s", 0, "x"), (902, " \n", "en", "s", 2, "x")]


def frame(spark, texts, **columns):
    rows = [(n, text, columns.get("lang", "en"), f"s{n % 3}", len(text), None) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def shingles(text: str, words: int) -> set:
    own = text.lower().split()
    return {tuple(own[i : i + words]) for i in range(max(len(own) - words + 1, 1))} if own else set()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_groups_equal_a_comparison_of_all_pairs(spark, words, percent):
    chance = random.Random(words)
    texts = [" ".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=chance.choice([1, 3, 8, 20, 60]))) for _ in range(60)]
    for _ in range(120):
        own = chance.choice(texts).split()
        for _ in range(chance.randint(0, 3)):
            own[chance.randrange(len(own))] = chance.choice("xyz")
        texts.append(" ".join(own[chance.randint(0, 1) :]).upper() if len(own) > 1 else own[0])
    sets = [shingles(text, words) for text in texts]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    documents = frame(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(documents, words, percent).collect()}
    assert {doc: found[doc] for doc in range(len(texts))} == {doc: (len(sets[doc]), least[doc]) for doc in range(len(texts))}
    assert found[900] == (0, 900) and found[901] == (0, 901)
    kept = set_join.one_per_group(documents.unionByName(documents.where("doc_id < 5")), words, percent)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id < 900").collect()) == sorted(set(least))


def test_tokens_equal_a_known_encoder_and_decode_again(spark):
    tokenizer = bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    chance = random.Random(1)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "\t", "é", "12", "²", "!", "中", "the", "Word", "\r\n", "😀", "́"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 12))) for _ in range(3000)] + ["aab" * 3000]
    documents = frame(spark, texts)
    rows = bpe.decode(bpe.encode(documents, tokenizer), tokenizer).where("doc_id is not null").collect()
    assert all(row.ids == known.encode_ordinary(row.text or "") and bytes(row.data) == (row.text or "").encode() for row in rows)
    assert sorted(rows, key=str) == sorted(bpe.encode_and_decode(documents, tokenizer).where("doc_id is not null").collect(), key=str)
    replaced = bpe.encode_and_decode(documents, tokenizer, data="text").where("doc_id is not null").collect()
    assert sorted((row.ids, row.text) for row in replaced) == sorted((row.ids, row.data) for row in rows)


def test_mixture_meets_its_targets(spark):
    chance = random.Random(2)
    documents = frame(spark, [" w" * chance.randint(1, 40) for _ in range(600)])
    rows = mixture.mix_sources(documents).collect()
    words = sum(row.size for row in rows)
    sources = {}
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        own = sources.setdefault((row.source_size, row.target), [0, 0])
        own[0], own[1] = own[0] + row.size, own[1] + row.taken
    assert all(size == own[0] and own[1] == int(target) and target <= 2 * size for (size, target), own in sources.items())
    assert abs(sum(target for _, target in sources) - 1.5 * words) < 1e-6
    assert rows and sorted(map(str, rows)) == sorted(map(str, mixture.mix_sources(documents.repartition(7)).collect()))
    mixed = mixture.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(row.text.split()) for row in mixed.collect()) == sum(row.taken for row in rows)


def test_targets_equal_sharing_in_turns(spark):
    chance = random.Random(8)
    for _ in range(4):
        sizes = {name: chance.choice([0, 1, 5, 40, 3000]) for name in chance.sample(["A", "a", "b", "ä", "z", "é", None], 5)}
        sized = spark.createDataFrame(list(sizes.items()), "source string, size long")
        names = sorted(sizes, key=lambda x: (x is None, x or ""))
        weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
        # Share by weight, fill those that get too much, and share what is left among the others.
        targets, left = {}, 1.5 * sum(sizes.values())
        while True:
            still = [name for name in names if name not in targets]
            share = {name: left * weights[name] / sum(weights[x] for x in still) for name in still}
            full = [name for name in still if share[name] > 2 * sizes[name]]
            if not full:
                break
            targets |= {name: 2.0 * sizes[name] for name in full}
            left -= sum(2.0 * sizes[name] for name in full)
        found = {row.source: row.target for row in mixture.source_targets(sized).collect()}
        assert found == pytest.approx(targets | share)


def test_languages_equal_plain_rank_distances(spark):
    def runs(text: str) -> list[str]:
        """One to three characters of the text, "." for all that is no letter: letters, letters with a word end, and letters around one."""
        marked = "".join(c.lower() if c.isalpha() else "." for c in text)
        found = [marked[i : i + n] for n in (1, 2, 3) for i in range(len(marked) - n + 1)]
        return [x for x in found if x.strip(".") and (len(x) < 3 or x[1] != "." and x[::2] != "..")]

    def code(run: str) -> int:
        """Equal frequencies are ranked by this number."""
        value = 0
        for c in run:
            value = value << 21 | (0 if c == "." else ord(c))
        return int(mix(np.array([(value | (1 << 62 if len(run) == 2 else 0)) % 2**64], dtype=np.uint64))[0]) % 2**32

    def ranks(counts: Counter) -> dict[str, int]:
        return {run: n for n, run in enumerate(sorted(counts, key=lambda x: (-counts[x], code(x)))[: language.PROFILE_LENGTH])}

    chance = random.Random(10)
    words = {lang: ["".join(chance.choices(letters, k=chance.randint(1, 8))) for _ in range(60)] for lang, letters in {"aa": "abcdeéfgh", "bb": "efghijklñ", "cc": "acegikmo"}.items()}
    rows = [(n, chance.choice([" ", ", ", "-"]).join(chance.choices(words[lang], k=chance.randint(1, 40))).title(), lang) for n, lang in enumerate(list(words) * 20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = {lang: ranks(Counter(run for _, text, own in rows if own == lang for run in runs(text))) for lang in words}
    for row in language.identify(documents.drop("lang"), language.learn_profiles(documents)).collect():
        own = ranks(Counter(runs(rows[row.doc_id][1])))
        most = language.PROFILE_LENGTH
        away = {lang: sum(min(abs(known[run] - n), most) if run in known else most for run, n in own.items()) for lang, known in profiles.items()}
        assert away[row.lang_pred] == min(away.values()) and row.score == pytest.approx(1 - min(away.values()) / (most * len(own)))


def test_languages_of_unseen_texts(spark):
    own = {"en": "the cat and this house with that thing", "de": "und der Hund ist nicht für das Haus", "fr": "le chat est dans la maison avec nous"}
    chance = random.Random(3)
    rows = [(n, " ".join(chance.choices(own[lang].split(), k=12)), lang, None, 0, None) for n, lang in enumerate(list(own) * 30)]
    documents = spark.createDataFrame(rows + ODD, SCHEMA)
    profiles = language.learn_profiles(documents.where("doc_id < 45"))
    found = {row.doc_id: row for row in language.identify(documents, profiles).collect()}
    assert all(found[n].lang_pred == lang for n, _, lang, *_ in rows) and found[900].lang_pred == found[902].lang_pred == "und"
    assert language.in_known_language(documents, profiles).count() == len(rows) + 1  # and the text without id


def test_only_texts_in_known_languages_stay(spark):
    # Made-up sentences in two known languages; the last rows are Polish, random letters and a short clean text.
    chance = random.Random(9)
    own = {"en": "the river and the old stone house were quiet in the evening when they came home from the market".split(),
           "es": "el río y la vieja casa de piedra estaban en silencio por la tarde cuando ellos volvieron del mercado".split()}
    rows = [(n, " ".join(chance.choices(own[lang], k=40)), lang, None, 0, None) for n, lang in enumerate(list(own) * 60)]
    odd = ["książki można wypożyczyć pod warunkiem że zostaną zwrócone w ciągu miesiąca", "xqzv kjwpf zzgx vbqk wxyj qqpz fjkx", "the old house"]
    documents = spark.createDataFrame(rows + [(500 + n, text, None, None, 0, None) for n, text in enumerate(odd)], SCHEMA)
    kept = language.in_known_language(documents, language.learn_profiles(documents), language.least_score(documents))
    assert {row.doc_id for row in kept.collect()} == {*range(120), 502}
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert language.in_known_language(unlabelled, language.learn_profiles(unlabelled), language.least_score(unlabelled)).count() == 123


def test_fingerprints_follow_changes(spark):
    chance = random.Random(4)
    texts = [" ".join(chance.choice(["the", "of"]) + " " + " ".join(chance.choices("abcdefghijk", k=3)) for _ in range(40)) for _ in range(12)]
    texts += [texts[0] + " the end b c", texts[1]]
    signed = frame(spark, texts).withColumn("signatures", spot_signatures.signatures(F.col("text")))
    pairs = {(row.left_id, row.right_id) for row in spot_signatures.similar_documents(signed.where("doc_id < 900")).collect()}
    sets = {row.doc_id: set(row.signatures) for row in signed.collect()}
    assert sets[1] == sets[13] and sets[900] == sets[901]
    assert {tuple(sorted(x)) for x in pairs} == {(0, 12)}
    alike = signed.where("doc_id = 0").select(spot_signatures.likeness(F.col("signatures"), F.col("signatures"))).first()[0]
    assert alike == 1.0


def test_fingerprints_follow_changes_between_kinds_of_text(spark):
    # Made-up texts: word lists whose last quarter is replaced by prose, a few words, and common words alone.
    listed = [f"item{n}" for n in range(60)]
    prose = " ".join(f"the quick{n} brown fox" for n in range(5))
    pairs = [(" ".join(listed), " ".join(listed[:45]) + " " + prose), ("red green blue grey", "red green blue of white"), ("to be or as to be by", "to be or as to be end")]
    signed = spark.createDataFrame(pairs, "a string, b string").select(*(spot_signatures.signatures(F.col(x)).alias(x) for x in "ab"))
    assert all(row[0] >= 0.4 for row in signed.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect())


def test_classifiers_score_unseen_texts(spark):
    chance = random.Random(6)
    plain = ["river", "stone", "walking", "market", "window", "evening", "garden", "letter"]

    def text(bad: bool, word: str) -> str:
        own = chance.choices(plain, k=60)
        return " ".join(own[:20] + [word] * 3 + own[20:]) if bad else " ".join(own)

    # "badword" stands in for abuse, "$$$" for junk.
    labelled = spark.createDataFrame([(n, text(n % 2 == 1, "badword"), n % 2) for n in range(300)], "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(labelled)
    scores = model.score(pa.array([text(True, "badword"), text(False, ""), None, ""]))
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] == scores[3]
    junk = spark.createDataFrame([(n, text(n % 2 == 1, "$$$ ### %%% $$$ |||"), 1 - n % 2) for n in range(300)], "doc_id long, text string, label int")
    unseen = spark.createDataFrame([(0, text(False, "")), (1, text(True, "$$$ ### %%% $$$ |||")), (2, None)], "doc_id long, text string")
    scored = {row.doc_id: row.score for row in compression.score_quality(unseen, compression.learn_quality(junk)).collect()}
    assert scored[0] > 0.7 > scored[1] and 0 <= scored[2] <= 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    tokenizer = bpe.Tokenizer({bytes([n]): n for n in range(256)})
    assert set_join.one_per_group(empty).count() == mixture.mixed_documents(empty).count() == bpe.encode(empty, tokenizer).count() == 0
    assert language.in_known_language(empty, language.learn_profiles(empty)).count() == 0
    for learn, score in ((toxicity.learn_toxicity, toxicity.score_toxicity), (compression.learn_quality, compression.score_quality)):
        assert score(empty, learn(empty.selectExpr("doc_id", "text", "1 as label"))).count() == 0


def test_near_copies_without_id_are_one_group(spark):
    words = [f"word{n}" for n in range(100)]
    texts = [" ".join(words), " ".join(words[:99] + ["other"])]
    documents = spark.createDataFrame([(None, text, "en", "s", len(text), None) for text in texts] + [(1, "another text of its own", "en", "s", 23, None)], SCHEMA)
    assert set_join.one_per_group(documents).count() == 2


def test_long_texts_link_exactly_at_the_threshold(spark):
    """Pairs of texts that differ at their end, just within and just beyond the similarity, over several lengths of sketches."""
    texts, linked = [], []
    for base, length in enumerate([250, 259, 515, 600, 1027, 3000]):
        own = [f"w{base}x{n}" for n in range(length)]
        for shift in (-4, -2, 0, 40):
            cut = length * 15 // 100 + shift
            pair = [f"{shift} ".join(own) + " end", f"{shift} ".join(own[:-cut] + ["other"]) + " end"]
            sets = [shingles(text, 4) for text in pair]
            linked.append(100 * len(sets[0] & sets[1]) >= 85 * len(sets[0] | sets[1]))
            texts += pair
    found = {r.doc_id: r.component_id for r in set_join.similar_groups(frame(spark, texts), 4, 85).collect()}
    assert [found[2 * n + 1] == 2 * n for n in range(len(linked))] == linked
    assert 6 <= sum(linked) < len(linked)


def test_least_language_score_comes_from_all_unseen_texts(spark, monkeypatch):
    """Texts of random letters, made up for the test, fit their languages' profiles more or less well."""
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 2)
    rng = np.random.default_rng(5)
    letters = {"xa": list("abcdefgh "), "xb": list("mnopqrst ")}
    rows = [(i, "".join(rng.choice(letters[lang], 20 + i % 90)), lang) for i in range(200) for lang in [("xa", "xb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unseen = [zlib.crc32(str(i).encode()) % 8 == 5 for i in range(200)]
    profiles = language.learn_profiles(docs.where(~F.col("doc_id").isin([i for i in range(200) if unseen[i]])), None)
    texts = [(text,) for (_, whole, _), new in zip(rows, unseen) if new for text in (whole, whole[: language.SHORT])]
    scores = [r.score for r in language.identify(spark.createDataFrame(texts, "text string"), profiles).collect() if r.lang_pred != language.UNKNOWN]
    assert len(scores) > 20
    assert language.least_score(docs) == pytest.approx(language.MARGIN * np.percentile(np.round(scores, 4), 1))
