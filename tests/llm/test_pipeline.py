"""The corpus pipeline on a small made-up corpus, whose columns have the names of what the stages derive."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

FIELDS = ("doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, items INT, n_words STRING, "
          "hit_words DOUBLE, kept STRING, id STRING")
OWN = ("en", "web", 7, "mine", 3, "many", 0.5, "yes", "x")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, folder = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    prose = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    passage = " ".join(f"item{k}" for k in range(40))
    texts = {k: prose(60) for k in range(200)} | {k: " | ".join(prose(40).split()) for k in range(200, 260)}
    texts |= {300: texts[0], 301: texts[1] + " more", 302: passage + " " + prose(30), 303: prose(40) + " write to a.b@c.org"}
    docs = spark.createDataFrame([(k, t, *OWN) for k, t in texts.items()], FIELDS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k in range(260)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_keep_the_right_documents_and_their_columns(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {*range(200), 303}
    assert rows[303].text == texts[303].replace("a.b@c.org", "<email>") and rows[5].text == texts[5]
    assert {tuple(r)[2:-1] for r in rows.values()} == {OWN} and all(r.pieces for r in rows.values())


def test_cutting_passages_keeps_other_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(F.col("doc_id") >= 302)
    rows = corpus_pipeline.decontaminate.remove_spans(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).orderBy("doc_id").collect()
    assert rows[0].text == texts[302][texts[302].index("item39") + 6:] and rows[1].text == texts[303]
    assert {tuple(r)[2:] for r in rows} == {OWN}
