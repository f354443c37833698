"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cabflow.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def lower(word: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in word)


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(texts: list[str | None], shortest: int, fewest: int, ratio: int) -> set[tuple]:
    counts = Counter(lower(w) for t in texts for w in RUN.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


@pytest.mark.parametrize("tile,stripe", [(4096, 1024), (7, 5)])
@pytest.mark.parametrize("shortest,fewest,ratio", [(5, 3, 2), (1, 1, 1.5)])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, tile, stripe, shortest, fewest, ratio):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    monkeypatch.setattr(spelling, "STRIPE", stripe)
    draw = random.Random(shortest)
    bases = ["".join(draw.choices("abcéÉñz", k=draw.randint(1, 9))) for _ in range(60)] + ["aaaaaa", "ab" * 300]
    texts: list[str | None] = [None, "", "×÷×÷× 12 中文", "Ünder-WAY 4ever\x00now"] * 3
    for base in bases:
        for _ in range(draw.choice([3, 30, 300])):
            word = list(base)
            for _ in range(draw.choice([0, 0, 0, 1, 2])):
                at = draw.randrange(len(word) + 1)
                word[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "é", "z"])
            texts.append("".join(word).upper() if draw.random() < 0.1 else f"{''.join(word)}, ")
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = [tuple(r) for r in spelling.group_spellings(docs, "text", shortest, fewest, ratio).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(texts, shortest, fewest, ratio)
    assert sum(r[1] is not None for r in found) > 10


def test_no_words(spark):
    empty = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.group_spellings(empty).count() == 0
    assert spelling.group_spellings(empty.limit(0)).count() == 0
