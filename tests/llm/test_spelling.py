"""Spelling variants against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from parkline.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _expected(words: list[str]) -> Counter:
    n = {w: k for w, k in Counter(words).items() if len(w) >= 7 and k >= 2}
    near = {w: [x for x in n if _near(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return Counter((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def _texts() -> list[str | None]:
    draw = random.Random(5)
    stems = ["".join(draw.choice("abcdeéñ") for _ in range(draw.choice([7, 8, 9, 12]))) for _ in range(25)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([2, 30, 400])
        for _ in range(6):
            k = draw.randrange(len(stem))
            changed = stem[:k] + draw.choice(["", "x", stem[k] + "b"]) + stem[k + 1:]
            words += [changed] * draw.choice([1, 2, 3])
            words += [changed[1:]] * 2
    draw.shuffle(words)
    texts = [" ".join(words[k:k + 50]) for k in range(0, len(words), 50)]
    return [*texts, None, "", "1234 ... ", "Z" * 40_000 + " " + "Z" * 40_000 + " " + "z" * 39_999 + " " + "z" * 39_999, *texts[:3]]


def test_variants_equal_a_search_over_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(3)
    words = [w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").lower())]
    found = spelling.variants(spelling.occurrences(docs))
    assert Counter(map(tuple, found.collect())) == _expected(words)


def test_no_words_give_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0


def test_blocks_larger_than_one_comparison_give_the_same_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    words = [w for t in _texts() for w in re.findall("[a-zÀ-ÿ]+", (t or "")[:9000].lower())]
    found = spelling.variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert Counter(map(tuple, found.collect())) == _expected(words)


def test_pairs_of_swapped_letters_are_two_edits_apart():
    a = pa.array(["abcdefg", "abcdefgh", "abcdefx"])
    i, j = spelling.near_pairs(a, pa.array(["abcdegf", "abcdefg"]))
    assert sorted(zip(i.tolist(), j.tolist(), strict=True)) == [(1, 1), (2, 1)]
    assert isinstance(i, np.ndarray)
