"""The removal of common lines against a count in Python; all texts are made up."""

import random
from collections import Counter

import pytest

from fleetpulse.llm import lines

ODD = [None, "", "\n", " \n\t", "é\nÉ", "x" * 50_000, "Menu\n menu \nMENU", "a\r\nb\n"]


def expected(texts, least):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    split = [(t or "").split("\n") for t in texts]
    docs = Counter(k for one in split for k in {key(x) for x in one} if k)
    kept = [[x for x in one if docs[key(x)] < least] for one in split]
    return [("\n".join(k), len(one), len(one) - len(k)) for one, k in zip(split, kept)]


def made_up(size, rng):
    shared = ["Home | About", "All rights reserved", "\tHOME | about ", *(f"notice {k}" for k in range(30))]
    return ODD + ["\n".join(rng.choice(shared) if rng.random() < 0.5 else f"line {rng.random()}" for _ in range(rng.randrange(9)))
                  for _ in range(size)]


@pytest.mark.parametrize("hot", [lines.HOT, 2])
def test_common_lines_go_from_every_document(spark, hot):
    texts = made_up(300, random.Random(1))
    docs = spark.createDataFrame([(n, t, "mine") for n, t in enumerate(texts)], "doc_id INT, text STRING, __line STRING").repartition(7)
    rows = lines.drop_common_lines(docs, least=5, batches=7, hot=hot).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in rows] == expected(texts, 5)
    assert {r["__line"] for r in rows} == {"mine"}


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    texts = ["same\na", "same\nb", "same\nb", "b\nsame\nsame"]
    docs = spark.createDataFrame([(None, texts[0]), *((1, t) for t in texts[1:])], "doc_id INT, text STRING")
    rows = lines.drop_common_lines(docs, least=4).collect()
    assert sorted((r.text, r.n_lines, r.n_dropped) for r in rows) == sorted(expected(texts, 4))


def test_empty_table(spark):
    assert lines.drop_common_lines(spark.createDataFrame([], "doc_id INT, text STRING")).count() == 0


def test_runs_are_merged_by_level(spark):
    runs = lines.Runs(spark, least=3, fanout=2)
    for batch in ([(1, 1), (2, 3)], [(1, 1), (2, 9)], [(3, 1)], [(1, 1), (3, 1)], [(4, 2)]):
        runs.add(spark.createDataFrame(batch, "line BIGINT, docs BIGINT"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {tuple(r) for r in runs.common().collect()} == {(1, 3), (2, 3)}  # 2 was common already when it came again
