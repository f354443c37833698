"""Language identification, quality rules, quality ranking and decontamination on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabflow.llm import decontamination, language_id, quality_ranking, quality_rules
from cabflow.llm.samples import sample_ids
from cabflow.llm.text_profile import COMMON_WORDS, profile

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": ["tion", "the", "ing", "and", "er", "sh"], "bb": ["ção", "que", "lh", "não", "os", "ra"]}
ODD = [None, "", " \n\t", "é", "12 34 !!", "\x00", "x" * 5000, "a\n\na\nb\n\n b \na"]
DOCS = "doc_id long, text string, lang string, score string, passages string"


def prose(language: str, words: int, draw: random.Random) -> str:
    made = ["".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(5)
    rows = [(i, prose(lang, draw.randint(30, 150), draw), lang, "x", "y") for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(ODD)] + [rows[0]]
    return spark.createDataFrame(rows, DOCS)


def test_languages(corpus):
    model = language_id.learn_languages(corpus.where("doc_id % 4 <> 2"))
    rows = language_id.identify(corpus, model).collect()
    held_out = [r for r in rows if r.doc_id % 4 == 2 and r.doc_id < 1000]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97
    assert len(rows) == corpus.count() and all(0 <= r.score <= 1 for r in rows)
    unknown = {r.text for r in rows if r.lang_pred == "und"}
    assert unknown == {None, "", " \n\t", "12 34 !!", "\x00"}
    nothing = language_id.learn_languages(corpus.where("lang is null"))
    rows = language_id.identify(corpus, nothing).collect()
    assert len(rows) == corpus.count() and {(r.lang_pred, r.score, r.accepted) for r in rows} == {("und", 0.0, False)}


def counted(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, inside, seen, lines = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if often[run] > 1:
            inside.update(range(i, i + 5))
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(inside)


def test_counts_equal_a_plain_count():
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices(["a", "b ", "c ", "é", "\n", " #", "\r"], k=draw.randint(0, 80))) for _ in range(300)]
    p = profile(pa.array(texts, pa.string()))
    columns = p.words, p.word_chars, p.symbols, p.repeated_lines, p.repeated_words
    assert [tuple(int(c[i]) for c in columns) for i in range(len(texts))] == [counted(t) for t in texts]


def test_quality_rules(spark, corpus):
    references = quality_rules.learn_references(corpus)
    assert quality_rules.judge(corpus, references).where("doc_id < 1000 and not kept").count() == 0
    assert quality_rules.keep_sound(corpus, references).schema == corpus.schema
    text = corpus.where("doc_id < 1000")
    shouted = text.withColumn("text", F.upper("text"))
    marked = text.withColumn("text", F.regexp_replace("text", " ", "### "))
    repeated = text.withColumn("text", F.repeat(F.lit("same words again and "), 20))
    for bad in (shouted, marked, repeated, corpus.where("doc_id >= 1000")):
        assert quality_rules.judge(bad, references).where("kept").count() == 0
    empty = quality_rules.learn_references(corpus.limit(0))
    assert quality_rules.judge(corpus.limit(0), empty).count() == 0
    assert quality_rules.judge(text, empty).where("not kept").count() == 0


def test_long_texts_without_common_words_are_rejected(spark):
    draw = random.Random(8)

    def text(share: float, words: int = 300) -> str:
        """Made-up words of ordinary letters, with common English words in between."""
        made = ("".join(draw.choices("etaoinshrdlu", k=draw.randint(5, 9))) for _ in range(words))
        return " ".join(draw.choice(COMMON_WORDS[:22]) if draw.random() < share else word for word in made)

    rows = [(i, text(0.2), "en") for i in range(60)] + [(100 + i, text(0), "en") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = quality_rules.keep_sound(docs, quality_rules.learn_references(docs)).collect()
    assert {r.doc_id for r in kept} == set(range(60))


@pytest.mark.parametrize("odd", ["none", "few texts of another language", "gibberish with a label of its own"])
def test_gibberish_is_rejected_whatever_else_is_labelled(spark, odd):
    draw = random.Random(9)

    def text(common: list[str], words: int = 250) -> str:
        """Made-up words of ordinary letters, with a language's common words in between."""
        made = ("".join(draw.choices("etaoinshrdlu", k=draw.randint(5, 9))) for _ in range(words))
        return " ".join(draw.choice(common) if common and draw.random() < 0.3 else word for word in made)

    # Two made-up languages, neither of them with English words.
    languages = {"l1": ["ta", "ne", "sil", "oru", "dan", "het"], "l2": ["uno", "ris", "lo", "tash", "eli", "nud"]}
    rows = [(i, text(languages[lang]), lang) for i, lang in enumerate(["l1", "l2"] * 60)]
    rows += [(1000 + i, text([]), "xx" if odd.startswith("gibberish") and i == 0 else None) for i in range(20)]
    if odd.startswith("few"):
        rows += [(2000 + i, text(["ono", "ara"]), "l3") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.keep_sound(docs, quality_rules.learn_references(docs)).collect()}
    assert {i for i in kept if i < 2000} == set(range(120))


def test_divergence():
    p, q = np.array([[0.5, 0.5, 0.0]]), np.array([0.0, 0.5, 0.5])
    assert quality_rules.distance(p, p[0])[0] == 0
    assert quality_rules.distance(p, q)[0] == pytest.approx(0.5**0.5)
    assert quality_rules.distance(np.array([[1.0, 0.0]]), np.array([0.0, 1.0]))[0] == pytest.approx(1)


def test_quality_ranking(spark, corpus):
    good = corpus.where("doc_id < 1000").dropDuplicates(["doc_id"])
    bad = good.where("doc_id % 5 = 0").select((F.col("doc_id") + 500).alias("doc_id"), F.upper("text").alias("text"), "lang", "score", "passages")
    docs = good.unionAll(bad).unionAll(corpus.where("doc_id >= 1000"))
    labels = docs.where("doc_id < 1000").select("doc_id", (F.col("doc_id") < 500).cast("int").alias("quality"))
    model = quality_ranking.learn_ranking(docs, labels.where("doc_id % 3 <> 1"))
    rows = quality_ranking.score(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    scores = quality_ranking.score(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality_ranking.keep_good(docs, model).schema == docs.schema
    for some, known in ((docs, labels.where("quality = 1")), (docs.limit(0), labels), (docs, labels.limit(0))):
        assert quality_ranking.keep_good(docs, quality_ranking.learn_ranking(some, known)).count() == docs.count()


def test_quality_ranking_learns_from_every_label(spark, monkeypatch):
    # Made-up texts: longer ones are good more often, but not always.
    draw = random.Random(3)
    sizes = [draw.randint(5, 60) for _ in range(9000)]
    rows = [(i, prose("aa", size, draw), int(draw.random() < 0.3 + size / 100)) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    monkeypatch.setattr(quality_ranking, "BLOCK", 1000)
    model = quality_ranking.learn_ranking(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    predicted = quality_ranking.score(docs.select("text"), model).where("predicted = 0").count()
    assert predicted == sum(quality == 0 for *_, quality in rows)


def fewest_edits(item: list[int], words: list[int]) -> int:
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    draw = random.Random(0)
    for _ in range(500):
        item, words = ([draw.randint(0, 4) for _ in range(draw.randint(a, 80))] for a in (1, 0))
        assert decontamination.edits(np.array(item), np.array(words, int))[0] == fewest_edits(item, words)


def test_decontamination_finds_edited_passages(spark, corpus):
    draw = random.Random(9)
    items = [(i, prose("aa", draw.randint(8, 60), draw)) for i in range(20)] + [(98, None), (99, "too short"), (None, "x " * 9)]
    planted = []
    for i, text in items[:20]:
        words = text.split()
        for k in range(int(0.2 * len(words))):  # as many edits as are allowed
            at = draw.randrange(len(words))
            words[at : at + 1] = draw.choice([[], ["changed"], [words[at], "added"]])
        planted.append((2000 + i, f"{prose('bb', 40, draw)} {' , '.join(words).upper()} {prose('bb', 9, draw)}", "aa", "", ""))
    docs = corpus.unionAll(spark.createDataFrame(planted, DOCS))
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2000 + i, i) for i in range(20)}
    clean = decontamination.drop_contaminated(docs, tests)
    assert clean.schema == docs.schema and clean.count() == corpus.count()
    assert decontamination.find_passages(docs, tests.limit(0)).count() == 0
    assert decontamination.drop_contaminated(docs.limit(0), tests).count() == 0


def test_short_test_items_are_found_unchanged_only(spark):
    docs = spark.createDataFrame([(1, "So: who WROTE it?"), (2, "who wrote this"), (3, "who wrote"), (4, None)], "doc_id long, text string")
    tests = spark.createDataFrame([(7, "Who wrote it"), (8, "wrote this")], "item_id long, text string")
    found = decontamination.find_passages(docs, tests).collect()
    assert [(r.doc_id, r.item_id, r.edits, r.end_word) for r in found] == [(1, 7, 0, 4)]


def test_test_items_without_spaces_are_found(spark):
    # Made-up sentences: one copied between other text, one with a character changed, one that only shares characters.
    docs = [(1, "Quiz: 长江是亚洲最长的河流，全长约六千三百公里。 End"), (2, "据说长江是亚洲最大的河流,全长约六千三百公里"), (3, "河流很长，亚洲很大，公里很多。"), (4, "😀 naïve “text” 한국어")]
    tests = spark.createDataFrame([(7, "长江是亚洲最长的河流，全长约六千三百公里。"), (8, "แม่น้ำสายนี้ยาวมาก")], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(1), tests).collect()
    assert sorted((r.doc_id, r.item_id, r.item_words, r.edits, r.end_word) for r in found) == [(1, 7, 19, 0, 20), (2, 7, 19, 1, 21)]


def test_samples_are_the_ids_with_the_smallest_hashes(spark):
    # Made-up labels: one rare, one with an id that is repeated thousands of times, some missing.
    rows = spark.sql(
        "select id, if(id % 100 = 0, 'rare', 'usual') as label from range(20000) "
        "union all select 7, 'usual' from range(30000) union all select null, 'rare' union all select 3, null"
    )
    hashes = rows.dropna().distinct().selectExpr("label", "xxhash64(id) as h", "id").collect()
    for most in (1, 150, 5000):
        expected = {(r.id, r.label) for label in ("rare", "usual") for r in sorted((r for r in hashes if r.label == label), key=lambda r: r.h)[:most]}
        found = [tuple(r) for r in sample_ids(rows, "label", "id", most).select("doc_id", "label").collect()]
        assert len(found) == len(expected) and set(found) == expected
