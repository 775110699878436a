"""Drops lines that many documents share, such as menus, notices and licence headers.

Lines are compared by a key: white space at both ends is taken off and A-Z is
lower-cased. A line is common when its key is in at least ``least`` documents;
it then goes from every document. Blank lines always stay.

Keys are counted in batches of documents. Each batch first leaves out, by a
merge anti join with the sorted runs of earlier batches, the keys that these
already show to be common, and then adds a sorted run of its own. When a level
holds ``FANOUT`` runs, merge joins make them one run of the next level, so a batch
meets few runs however many there were. Runs are bucketed by key: joins and
merges read them in place, and only the new batch is shuffled.

Null and empty texts are one blank line. Every row is a document, also where
rows or ids repeat. Other columns are kept; ``n_lines``, ``n_dropped`` and the
text column are replaced. An empty table gives an empty result. Keys are
compared by 64-bit hashes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.stored import stored
from fleetpulse.session import run_folder

#: Batches that a table is counted in, if it has as many files.
BATCHES = 6
#: Runs of one level that are merged into one of the next.
FANOUT = 3
#: Keys with at least this part of all line counts are looked up in a broadcast; there can't be more of them than this.
HOT = 100_000

_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column) -> Column:
    """The hash of every line's key; null for blank lines."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(_BLANKS))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(_split(F.translate(text, _UPPER, _UPPER.lower())), key)


class Runs:
    """Levels of sorted runs (line, docs); a key may be in several runs, each with the documents counted there."""

    def __init__(self, spark: SparkSession, least: int, fanout: int = FANOUT):
        self.spark, self.least, self.fanout = spark, least, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, counts: DataFrame) -> None:
        """Adds a batch's (line, docs), without the keys that a run already shows to be common."""
        for run in (name for level in self.levels for name in level):
            known = self.spark.table(run).filter(F.col("docs") >= self.least)
            counts = counts.join(known.hint("merge"), "line", "left_anti")
        self._place(counts, 0)

    def common(self) -> DataFrame:
        """(line, docs) of all common keys, as a stored table; ``docs`` may leave out batches after a key became common."""
        found = stored(self._merged([name for level in self.levels for name in level]).filter(F.col("docs") >= self.least),
                       "common_lines")
        for level in self.levels:
            self._forget(level)
        self.levels = []
        return found

    def _place(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", run_folder(self.spark, "line_runs")).saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merged(full), level + 1)
            self._forget(full)

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for name in runs[1:]:
            more = self.spark.table(name).withColumnRenamed("docs", "more").hint("merge")
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
            rows = rows.join(more, "line", "full").select("line", docs.alias("docs"))
        return rows

    def _forget(self, runs: list[str]) -> None:
        for name in runs:  # the files stay in the folder of this run, as those of all jobs do
            self.spark.sql(f"DROP TABLE {name}")


def common_lines(keyed: DataFrame, least: int, batches: int = BATCHES) -> DataFrame:
    """(line, docs) of the keys in at least ``least`` rows of ``keyed``, a stored table with the lists ``lines``."""
    spark, files = keyed.sparkSession, sorted(keyed.inputFiles())
    runs = Runs(spark, least)
    for k in range(max(1, min(batches, len(files)))):
        part = spark.read.schema(keyed.schema).parquet(*files[k::batches]) if files else keyed
        lines = part.select(F.explode(F.array_compact(F.array_distinct("lines"))).alias("line"))
        runs.add(lines.groupBy("line").agg(F.count("*").alias("docs")))
    return runs.common()


def _without(lines: Column, drop: Column) -> Column:
    """``lines`` without the places (from 0) in ``drop``, which ascend: the slices between them, put together."""
    edges = F.concat(F.array(F.lit(-1)), drop, F.array(F.size(lines)))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(drop)), lambda k: F.slice(
        lines, F.get(edges, k) + 2, F.get(edges, k + 1) - F.get(edges, k) - 1)))


def drop_common_lines(docs: DataFrame, least: int = 10, key: str = "doc_id", text: str = "text",
                      batches: int = BATCHES, hot: int = HOT) -> DataFrame:
    """``docs`` without common lines, with ``n_lines`` (before) and ``n_dropped``."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    place = [F.col(f"`{key}`").alias("__id"), F.xxhash64(whole).alias("__body")]  # tells rows with one id apart
    keyed = stored(docs.select(*place, _keys(whole).alias("lines")), "document_lines")
    common = common_lines(keyed, least, batches)
    total = common.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    often = F.col("docs") >= total / hot
    # A very common key is found in the broadcast. Its rows then get keys of their own, so that the merge join stays even.
    lines = keyed.select("__id", "__body", F.posexplode("lines").alias("at", "line")).filter("line is not null").join(
        F.broadcast(common.filter(often).select("line", F.lit(True).alias("hot"))), "line", "left")
    probe = F.when(F.col("hot"), F.xxhash64("__id", "at")).otherwise(F.col("line"))
    rest = common.filter(~often).select(F.col("line").alias("probe"), F.lit(True).alias("found"))
    dropped = (lines.withColumn("probe", probe).join(rest, "probe", "left").filter("hot or found")
               .groupBy("__id", "__body").agg(F.sort_array(F.collect_set("at")).alias("__drop")))
    other = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    split = docs.select(*(F.col(f"`{c}`") for c in other), whole.alias("__text"), *place)
    same = split["__id"].eqNullSafe(dropped["__id"]) & (split["__body"] == dropped["__body"])
    left = split.join(dropped, same, "left")
    return left.select(
        *(split[f"`{c}`"] for c in other),
        F.when(F.col("__drop").isNull(), F.col("__text")).otherwise(
            F.array_join(_without(_split(F.col("__text")), F.col("__drop")), "\n")).alias(text),
        F.size(_split(F.col("__text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("n_dropped"))
