"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are left out of a training sample, so rows times this bounds its size.
SAMPLE_CHARS = 40_000

#: With more labels than this holds full samples of, each label has a smaller one.
LABELLED_ROWS = 16_000

_SCALE = 1 << 30


def thin(rows: DataFrame, key: str, label: str, most: int, per_label: bool = False) -> DataFrame:
    """About ``most`` of the rows that carry a label (of each label, with ``per_label``), chosen by a hash of ``key``.

    The choice doesn't depend on partitioning, so a recomputed task picks the
    same rows. A hard limit a tenth above holds even if keys repeat. With
    ``per_label``, many labels lower ``most``, but each keeps one row at least.
    """
    rows = rows.filter(F.col(label).isNotNull()).withColumn("__hash", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_SCALE)))
    if per_label:
        sizes = rows.groupBy(label).agg(F.count("*").alias("__count"), F.min("__hash").alias("__least"))
        labels = max(1, sizes.count())
        most = max(1, min(most, LABELLED_ROWS // labels))
        share = F.greatest(F.least(F.lit(1.0), most / F.col("__count")), (F.col("__least") + 1) / _SCALE)
        picked = rows.join(sizes.select(label, share.alias("__share")), label)
        bound = (most + 1) * labels
    else:
        total = rows.count()
        picked = rows.withColumn("__share", F.lit(min(1.0, most / max(1, total))))
        bound = most
    return (picked.filter(F.col("__hash") < F.col("__share") * _SCALE)
            .drop("__share", "__hash").limit(bound + bound // 10 + 1))


def labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int):
    """An Arrow table (text, label) of at most about ``most`` labelled documents.

    The labels are thinned first; what is left is small by construction, so
    it is broadcast and the documents are filtered where they are read.
    """
    chosen = F.broadcast(thin(labels.select(key, label), key, label, most))
    texts = docs.select(F.col(key), F.col(text).alias("text")).filter(F.length(text) <= SAMPLE_CHARS)
    return texts.join(chosen, key).select("text", F.col(label).cast("double").alias("label")).toArrow()
