"""Near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its word shingles. Each signature coordinate holds
the smallest of the set's hashes under one hash function, so two documents
agree in a coordinate with the probability of their similarity. Documents are
posted under their coordinate-value pairs; those that share enough of them are
compared on their full sets.

- Documents with equal sets are one class, and only its smallest id goes on.
- Merging skips values that no other document has. A document with fewer than
  the match threshold of shared values can't have a partner and drops out; of
  the rest only a prefix, the rarest values, is posted: two documents above the
  threshold must share a value there. A passage found everywhere makes frequent
  values, which are seldom posted.
- Under each posted value the smallest set is the hub. All others there are
  compared with it, which joins large groups of copies with one comparison for
  each of their hubs.
- Documents that met at the hubs of one group form a cell. Its core is the
  shingles that at least half of them hold. All are compared with the document
  nearest to the core, which joins copies that differ from the hubs in other
  places.
- Two documents of a cell with too little of the core can only be linked if they
  share shingles outside it. They are posted again under the rarest of these,
  and only those that meet there are compared. Copies edited in different places
  share none, so no group is expanded into its pairs, and no link is lost.

The match threshold is so low that a pair at the wanted similarity stays below
it with a chance of less than one in a million.

Null texts, empty texts and null ids are linked with nothing. Rows that repeat
an id count as one document.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.stored import stored
from fleetpulse.llm.words import NON_SPACE, annotate, as_lists, find_words, mix, windows

#: Coordinates of a signature.
COORDINATES = 64
MISS = 1e-6

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def match_threshold(similarity: float) -> int:
    """The most matches that a pair of this similarity misses with a chance below ``MISS``."""
    chance, least = 0.0, 0
    while least < COORDINATES:
        chance += comb(COORDINATES, least) * similarity ** least * (1 - similarity) ** (COORDINATES - least)
        if chance > MISS:
            break
        least += 1
    return max(1, least)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, sorted within each text, and how many each has.

    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    words = find_words(texts, NON_SPACE)
    hashes, at = windows(words, size)
    owner = np.searchsorted(words.first, at, side="right") - 1
    counts = words.counts
    for length in range(1, size):
        whole = np.flatnonzero(counts == length)
        total = np.full(len(whole), length, dtype=np.uint64)
        for k in range(length):
            total = mix(total * np.uint64(31) + words.hashes[words.first[whole] + k])
        hashes, owner = np.concatenate([hashes, total]), np.concatenate([owner, whole])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def _sketch(size: int, least: int):
    def compute(texts: pa.Array):
        hashes, counts = shingle_sets(texts, size)
        full = np.flatnonzero(counts)
        heads = (np.cumsum(counts) - counts)[full]
        whole = np.zeros((2, len(counts)), dtype=np.uint64)
        if len(full):
            whole[0, full] = np.add.reduceat(hashes, heads)
            whole[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), heads)
        big = counts[full] >= least
        chosen = np.zeros((big.sum(), COORDINATES), dtype=np.uint64)
        if big.any():
            for k, seed in enumerate(_SEEDS):
                chosen[:, k] = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, heads)[big]
            chosen = mix(chosen + np.arange(COORDINATES, dtype=np.uint64))
        lengths = np.zeros(len(counts), dtype=np.int64)
        lengths[full[big]] = COORDINATES
        return [counts, whole[0].view(np.int64), whole[1].view(np.int64),
                as_lists(chosen.ravel().view(np.int64), lengths, pa.int64())]
    return compute


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) of every row.

    Documents are linked if at least ``percent`` in a hundred of their united
    shingles of ``size`` words are common to both. ``component_id`` is the
    smallest key that links lead to, and ``kept`` marks the row with that key.
    """
    least = -(-percent // max(1, 100 - percent))  # smaller sets are only similar if they are equal
    needed = match_threshold(percent / 100)
    sketch = stored(annotate(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text",
                             "n BIGINT, h1 BIGINT, h2 BIGINT, signature ARRAY<BIGINT>", _sketch(size, least),
                             carry=["id"]), "near_duplicates")
    linkable = sketch.filter("n > 0 and id is not null")
    classes = stored(linkable.groupBy("n", "h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                     .filter("first < last").drop("last"), "near_duplicates")
    same = ["n", "h1", "h2"]
    shown = linkable.join(classes, same, "left").filter("first is null or first = id").filter(F.size("signature") > 0)
    posted = stored(_prefixes(shown.select("id", "n", "signature"), needed), "near_duplicates")
    sets = stored(_full_sets(docs, posted.select("id").distinct(), size, key, text), "near_duplicates")

    links = stored(_linked(_hubs(posted), sets, percent), "near_duplicates")
    cells = stored(_cells(_hubs(posted), components(links.filter("linked")), sets), "near_duplicates")
    nearest = stored(cells.groupBy("cell").agg(
        F.max_by("id", F.struct(2 * F.col("inside") - F.col("n"), "id")).alias("a")), "near_duplicates")
    central = cells.join(nearest, "cell").select("a", F.col("id").alias("b")).filter("a <> b").distinct()
    groups = components(links.unionByName(_linked(central, sets, percent)).filter("linked"))
    pairs = _linked(_between(cells, nearest, groups, percent), sets, percent)
    others = components(pairs.filter("linked").select(F.col("ga").alias("a"), F.col("gb").alias("b")))

    joined = groups.select("id", F.col("component").alias("group")).join(
        others.select(F.col("id").alias("group"), "component"), "group", "left").select(
        "id", F.coalesce("component", "group").alias("component"))
    lone = others.join(groups, "id", "left_anti")
    final = stored(joined.unionByName(lone), "near_duplicates").withColumnRenamed("id", "first")
    rows = sketch.select("id", *same).join(classes, same, "left").withColumn("first", F.coalesce("first", "id"))
    component = F.coalesce("component", "first")
    return rows.join(final, "first", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _prefixes(shown: DataFrame, needed: int) -> DataFrame:
    """(id, n, value): the rarest shared values of each document that has enough of them."""
    values = shown.select("id", "n", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("times")).filter("times > 1")
    ranked = (values.join(shared, "value").groupBy("id", "n")
              .agg(F.array_sort(F.collect_set(F.struct("times", "value"))).alias("ranked"))
              .filter(F.size("ranked") >= needed))
    prefix = F.slice("ranked", F.lit(1), F.size("ranked") - needed + 1)
    return ranked.select("id", "n", F.explode(prefix).alias("p")).select("id", "n", F.col("p.value").alias("value"))


def _full_sets(docs: DataFrame, ids: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """The whole shingle sets of the documents in ``ids``; of rows that repeat an id, one."""
    def compute(texts: pa.Array):
        hashes, counts = shingle_sets(texts, size)
        return [as_lists(hashes.view(np.int64), counts, pa.int64())]

    chosen = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(ids, "id")
    return annotate(chosen, "text", "shingles ARRAY<BIGINT>", compute, carry=["id"]).dropDuplicates(["id"])


def _hubs(posted: DataFrame) -> DataFrame:
    """(a, b): the smallest sets found under the values of each document b."""
    hubs = posted.groupBy("value").agg(F.min(F.struct("n", "id")).alias("least"))
    return (posted.join(hubs, "value").select(F.col("least.id").alias("a"), F.col("id").alias("b"))
            .filter("a <> b").distinct())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, ...) and whether their full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .withColumn("linked", F.col("common") * 100 >= (F.size("left") + F.size("right") - F.col("common")) * percent)
            .select(*pairs.columns, "linked"))


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members (cell, id, ...) and the group ``g`` of each."""
    return members.join(groups, "id", "left").withColumn("g", F.coalesce("component", "id")).drop("component")


def _cells(met: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(cell, id, n, inside, extra): each member's share of its cell's core, and the other shingles it has in common.

    ``extra`` holds (times, shingle), the rarest first. Shingles that no other
    member has are left out, for no pair can share them.
    """
    members = met.join(groups.withColumnRenamed("id", "a"), "a", "left").select(
        F.coalesce("component", "a").alias("cell"), F.col("b").alias("id")).distinct()
    grouped = _grouped(members, groups)
    several = grouped.groupBy("cell").agg(F.min("g").alias("low"), F.max("g").alias("high")).filter("low < high")
    members = stored(grouped.join(several.select("cell"), "cell").drop("g"), "near_duplicates")
    held = members.join(sets, "id").select("cell", "id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = (held.groupBy("cell", "shingle").agg(F.count("*").alias("times")).filter("times > 1")
              .join(members.groupBy("cell").agg(F.count("*").alias("members")), "cell")
              .select("cell", "shingle", "times", (F.col("times") * 2 >= F.col("members")).alias("core")))
    return held.join(shared, ["cell", "shingle"]).groupBy("cell", "id", "n").agg(
        F.count_if("core").alias("inside"),
        F.array_sort(F.collect_list(F.when(~F.col("core"), F.struct("times", "shingle")))).alias("extra"))


def _between(cells: DataFrame, nearest: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a cell from different groups (ga, gb) that may be linked.

    A pair needs a number of common shingles that follows from its sizes. What
    the core can't supply must come from outside, so each member is posted under
    as many of its rarest outer shingles as leave fewer than that. Members that
    the core alone could link are posted under the core, too.

    The smaller document of a pair needs a larger part of its shingles in common
    than the larger one does. Each member is posted once for either role, and
    only different roles meet. So a few short documents, which the core could link
    with all longer ones, don't make the longer ones meet each other.

    Cells whose nearest documents are in one group post together. Under each
    posting the largest group is the main one, and only members outside it look
    for partners.
    """
    grouped = _grouped(cells, groups)
    homes = nearest.join(groups.withColumnRenamed("id", "a"), "a", "left").select("cell", F.coalesce("component", "a").alias("home"))
    # All that is known of a cell is in one small table: a single join by cell can split a large cell over tasks.
    about = stored(grouped.groupBy("cell").agg(F.min("n").alias("least"), F.min("g").alias("low"), F.max("g").alias("high"))
                   .filter("low < high").join(homes, "cell").select("cell", "least", "home"), "near_duplicates")

    def postings(larger: bool, partner: Column) -> Column:
        """The places of a member in one role; ``partner`` is the smallest size that the other document can have."""
        needed = (F.ceil((F.col("n") + partner) * percent / (100 + percent) - 1e-6) - F.col("inside")).cast("int")
        outer = F.slice("extra", F.lit(1), F.greatest(F.lit(0), F.size("extra") - F.greatest(needed, F.lit(1)) + 1))
        core = F.when(needed <= 0, F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<bigint>"))
        return F.transform(F.concat(core, F.transform(outer, lambda e: e["shingle"])),
                           lambda at: F.struct(F.lit(larger).alias("larger"), at.alias("at")))

    smallest = F.greatest("least", F.ceil(F.col("n") * percent / 100 - 1e-6))
    both = F.explode(F.concat(postings(False, F.col("n")), postings(True, smallest)))
    rows = grouped.join(about, "cell").select("home", "id", "n", "g", both.alias("p")).select(
        "home", "id", "n", "g", "p.larger", "p.at").distinct()
    place = ["home", "at"]
    mains = (rows.groupBy(*place, "g").count().groupBy(*place)
             .agg(F.max_by("g", F.struct("count", "g")).alias("main"), F.count("*").alias("kinds")).filter("kinds > 1"))
    rows = stored(rows.join(mains.drop("kinds"), place), "near_duplicates")
    left = rows.filter("g <> main").select(*place, "larger", F.col("id").alias("a"), F.col("n").alias("na"), F.col("g").alias("ga"))
    right = rows.select(*place, (~F.col("larger")).alias("larger"), F.col("id").alias("b"), F.col("n").alias("nb"),
                        F.col("g").alias("gb"), "main")
    ordered = F.col("larger") == (F.struct("na", "a") > F.struct("nb", "b"))
    close = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    return (left.join(right, [*place, "larger"]).filter("ga <> gb and (gb = main or not larger)").filter(ordered & close)
            .select("a", "b", "ga", "gb").distinct())
