"""Spelling variants against all pairs of words; all words are made up."""

import random
from collections import Counter

import pytest

from fleetpulse.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts, factor):
    forms, out = {}, []
    around = {w: [x for x in counts if near(w, x)] for w in counts}
    for word, found in around.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= factor * counts[word]:
            forms[word] = best
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, forms.get(word), root, counts[word], len(around[word]), counts.get(forms.get(word))))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("stretch", [spelling.STRETCH, 5000])
def test_variants_equal_all_pairs(spark, stretch):
    rng = random.Random(5)
    words = ["".join(rng.choice("aabéÿ÷") for _ in range(rng.randrange(4, 8))) for _ in range(250)] + ["z" * 70, "z" * 71, "z" * 72]
    counts = Counter({w: rng.choice((2, 3, 25, 400)) for w in words} | {"kkkkk": 400, "kkkkm": 30, "kkkmm": 2})
    texts = [None, "", "a b, ab1", "Once", *(" ".join([w.replace("a", "A")] * n) for w, n in counts.items())]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id INT, text STRING, word STRING")
    rows = spelling.spelling_variants(docs, letters=4, times=2, stretch=stretch).collect()
    found = expected(counts, 10)
    assert sorted((tuple(r) for r in rows), key=lambda r: r[0]) == found
    assert any(r[1] and r[2] != r[1] for r in found)  # some roots are two steps away


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, None)], "doc_id INT, text STRING")).count() == 0
