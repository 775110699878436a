"""Jobs over a folder of corpus tables; each takes the session and the folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontaminate, language, lines, markov, neardup, pieces, pii, quality, topk, toxicity, tries, warc
from fleetpulse.llm.examples import SAMPLE_CHARS, labelled, thin
from fleetpulse.llm.words import fold

#: Labelled documents that a classifier is fitted on.
TOXICITY_EXAMPLES = 6000
QUALITY_EXAMPLES = 4000
#: The same for each language.
LANGUAGE_EXAMPLES = 400


#: Documents below this quality score are poor.
GOOD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _examples(spark: SparkSession, folder: str, docs: DataFrame, label: str, most: int) -> tuple[pa.Array, pa.Array]:
    """Texts and labels of documents outside the held-out fold."""
    labels = table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    rows = labelled(docs, labels, "doc_id", "text", label, most)
    return rows.column("text").combine_chunks(), rows.column("label").to_numpy()


def _held_out(folds: int, held: int) -> Column:
    return (fold("doc_id", folds) == held).alias("held_out")


def _predicted(limit: float) -> Column:
    return (F.col("score") >= limit).cast("int").alias("predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones; a fifth of the documents is held out for tests."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(*_examples(spark, folder, docs, "toxic", TOXICITY_EXAMPLES))
    return toxicity.score(docs, model, carry=["doc_id"]).select(
        "doc_id", _held_out(5, 0), "score", _predicted(0.5), "offending")


def quality_model(spark: SparkSession, folder: str) -> quality.Model:
    """The classifier fitted on the folder's labelled documents."""
    docs = table(spark, folder, "documents")
    return quality.fit(*_examples(spark, folder, docs, "quality", QUALITY_EXAMPLES))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, learned from the labelled ones; a fifth is held out for tests."""
    scored = quality.score(table(spark, folder, "documents"), quality_model(spark, folder), carry=["doc_id"])
    return scored.select("doc_id", _held_out(5, 0), "score", _predicted(GOOD))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items, and how much of them that is."""
    found = decontaminate.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"), carry=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the others' tags; a quarter of the documents is held out."""
    docs = table(spark, folder, "documents")
    known = docs.filter((fold("doc_id", 4) != 2) & F.col("text").isNotNull()).select("doc_id", "lang")
    chosen = F.broadcast(thin(known, "doc_id", "lang", LANGUAGE_EXAMPLES, per_label=True))
    # The start of a long text shows its language; leaving the text out could lose a language of long texts.
    starts = docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    rows = starts.join(chosen, "doc_id").select("text", "lang").toArrow()
    model = language.fit(rows.column("text").combine_chunks(), rows.column("lang").to_pylist())
    lettered = docs.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return language.predict(lettered, model, carry=["doc_id", "has_letter"]).select(
        "doc_id", _held_out(4, 2),
        F.when(F.col("has_letter"), F.col("nearest")).otherwise("und").alias("lang_pred"), "score", "rejected")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of what the patterns find."""
    docs = table(spark, folder, "documents")
    found = pii.find(docs, pii.fit_on(docs), carry=["doc_id"])
    base = F.filter("personal", lambda s: s["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Each document as ids of a SentencePiece model, and whether they decode to the same text.

    ``model`` is the model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    codec = pieces.Codec.load(model or default_piece_model())
    encoded = pieces.encode_and_check(table(spark, folder, "documents"), codec, carry=["doc_id"])
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep of each."""
    return neardup.near_duplicates(table(spark, folder, "documents"), size=4)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by inner product of every fiftieth vector."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the corpus; a seventh is held out of its training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", _held_out(7, 2))
    return markov.score(docs, ~F.col("held_out"), carry=["doc_id", "held_out"])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back in the order of their URLs and times.

    The table has no capture times. Ids follow the order of capture, so each stands for one second.
    """
    seconds = F.timestamp_seconds(F.lit(1_767_225_600) + F.pmod(F.col("page_id"), F.lit(10 ** 9)))
    return warc.archive_and_index(table(spark, folder, "pages"), time=seconds).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        "captured", "archive", "position")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten or more documents share: how many go, and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_common_lines(docs, least=10).select("doc_id", "n_lines", "n_dropped",
                                                          F.sha2("text", 256).alias("kept_sha256"))


#: Ids that are joined to one text before they are hashed.
_IDS = 1 << 16


def _id_digests(members: DataFrame) -> DataFrame:
    """(ending, digest) of the ``conv_id`` with each ending, in ascending order.

    Texts of up to 65,536 ids are made in parallel; only the hash itself, which
    has to see one after the other, runs along a whole group.
    """
    ids = members.groupBy("ending", F.floor(F.col("conv_id") / _IDS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            rows = []
            for ending, ids in zip(batch.column("ending").to_pylist(), batch.column("ids").to_pylist()):
                if ending != last:
                    if running:
                        rows.append({"ending": last, "digest": running.hexdigest()})
                    last, running = ending, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist(rows, batch.schema.remove(1).append(pa.field("digest", pa.string())))
        if running:
            yield pa.RecordBatch.from_pylist([{"ending": last, "digest": running.hexdigest()}])

    return ids.repartition("ending").sortWithinPartitions("ending", "part").select("ending", "ids").mapInArrow(
        digest, "ending STRUCT<a: BIGINT, b: BIGINT>, digest STRING")


def conversation_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that the conversations have, how many share it, and the words that storing it once saves."""
    nodes, members = tries.prefix_tree(turns, conversations)
    ended = nodes.filter("ending is not null").join(_id_digests(members), "ending")
    inner = nodes.filter("ending is null").withColumn("digest", F.sha2(F.lit(""), 256))
    return ended.unionByName(inner).drop("ending").withColumnRenamed("digest", "ends_sha256")
