"""The n-gram join against all pairs, components against a walk, revisits by hand, the stages in order."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

import corpus_pipeline
from cabflow.llm import ngram_join
from cabflow.llm.components import connected_components
from cabflow.llm.revisits import resolve_revisits

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(nodes, links) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def root(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("tile", [1_000_000, 300])
@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_join_equals_all_pairs(spark, monkeypatch, tile, width, percent):
    monkeypatch.setattr(ngram_join, "TILE_NGRAMS", tile)
    draw = random.Random(width)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one two", "ONE  two", "one two x"]
    for _ in range(14):
        base = draw.choices(vocabulary, k=draw.randint(3, 120))
        for _ in range(draw.randint(1, 9)):
            words = list(base)
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    # The second text is linked with the first, though many of its n-grams are in no other text.
    w, a, z = ([f"{letter}{i}" for i in range(100)] for letter in "waz")
    texts += [" ".join(words) for words in (w[1:92], w[1:91] + a[1:14], w[1:74] + a[8:14] + z[1:13])]
    draw.shuffle(texts)
    sets = {i: shingles(t, width) for i, t in enumerate(texts)}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = groups(sets, links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.link_documents(docs, width, percent).collect()}
    assert found == {i: (len(s), expected[i], sum(i in pair for pair in links)) for i, s in sets.items()}


def test_join_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, component_id string")
    assert ngram_join.link_documents(empty).count() == 0
    assert ngram_join.keep_one_of_each_group(empty).schema == empty.schema


def test_one_row_of_each_group_stays(spark):
    words = [" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcde"]
    rows = [  # repeated rows, a repeated id, missing ids, near copies and texts without words
        (1, words[0]), (1, words[0]), (1, words[1]), (None, words[2]), (None, words[2] + " more"), (None, words[3]),
        (2, words[4] + " more"), (3, words[4]), (4, None), (5, ""), (None, None),
    ]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "")[:2] for r in kept) == ["", "", "", "a0", "b0", "c0", "d0", "e0"]


def test_links_are_counted_once_when_a_tile_is_empty(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_NGRAMS", 30)
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (2, text + " x"), (3, text + " y")], "doc_id long, text string")
    assert {(r.component_id, r.n_links) for r in ngram_join.link_documents(docs).collect()} == {(1, 2)}


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1060)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == groups({n for pair in links for n in pair}, links)


def test_revisits(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [  # made-up captures: id, url, day, kind, headers
        (1, "http://www.Example.org/a/", 0, "response", {"ETag": 'W/"x"', "Content-Type": "text/html", "Date": "d1"}),
        (2, "https://example.org/a", 5, "revisit", {"etag": '"x"', "date": "d2", "Content-Type": "ignored"}),
        (3, "https://example.org/a#top", 7, "response", {"ETag": '"y"'}),
        (4, "https://example.org:443/a", 7, "revisit", {"ETag": '"x"'}),
        (5, "https://example.org/a?utm_source=q", 9, "revisit", {"ETag": '"x"'}),
        (6, "https://example.org/b", 9, "revisit", None),
        (7, None, 9, "revisit", None),
        (8, "https://example.org/a", 12, "revisit", None),
    ]
    records = spark.createDataFrame(
        [(i, url, day + dt.timedelta(days=d), kind, headers) for i, url, d, kind, headers in rows],
        "record_id long, url string, fetched_at timestamp, kind string, headers map<string, string>",
    )
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in found.items()} == {
        2: (1, "resolved"), 4: (1, "resolved"), 5: (3, "changed"), 6: (None, "missing"), 7: (None, "missing"), 8: (3, "resolved")
    }
    assert found[2].headers == {"content-type": "text/html", "etag": '"x"', "date": "d2"}
    assert resolve_revisits(records.limit(0)).count() == 0


def test_pipeline_of_empty_tables(spark, sf_mid, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf_mid}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_stages_keep_clean_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality = 1")
    # Texts of a few words are rejected for their length.
    good = {r.doc_id for r in docs.join(labels, "doc_id").collect() if len(r.text.split()) >= 10}
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, sf_mid)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert len(good - ids) <= 0.01 * len(good)
        docs = kept
