"""Prepares a corpus for training: drops poor, repeated and contaminated documents, masks personal data, encodes.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
``folder`` holds the tables ``labels`` and ``benchmark``. Stages work on any
columns beside ``doc_id`` and ``text`` and pass them on. The last one adds the
ids of the text's pieces.

- Documents whose quality score is below 0.3 are dropped. Empty texts have no
  quality of their own and score the share of good documents in training.
- Of each group of near duplicates (five-word shingles, four fifths in common)
  the document with the smallest id stays; rows that repeat an id stay together.
- Documents with at least a twentieth of their words in passages of the
  benchmark are dropped; all others keep their text.
- Personal data is replaced by its kind, as in ``<email>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontaminate, neardup, pieces, pii, queries
from fleetpulse.llm.stored import stored
from fleetpulse.llm.words import wrapped


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = queries.quality_model(spark, folder)
    scored = queries.quality.score(wrapped(docs), model, carry=["__row"])
    return scored.filter(F.col("score") >= queries.GOOD).select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    dropped = neardup.near_duplicates(docs, size=5, percent=80).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.remove_documents(docs, queries.table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pii.mask(docs, pii.fit_on(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode(docs, pieces.Codec.load(queries.default_piece_model()))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written and read again by the next stage."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
