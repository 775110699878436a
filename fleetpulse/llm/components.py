"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.stored import stored


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); the component is its smallest id.

    Links are rewired in rounds until each id is linked with its smallest one
    only: an id's larger neighbours, and then its smaller ones, are linked to
    the smallest of all. Paths shrink by half or more in a round, and minima
    are combined before each exchange, so an id with very many links is no
    burden for one task. No links give an empty table.
    """
    def both(edges: DataFrame) -> DataFrame:
        return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), job)
    while True:
        near = both(edges)
        wide = near.join(lowest(near), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.filter("a <> b").distinct()
        tight = wide.join(lowest(wide), "a")
        new = tight.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                           F.col("low").alias("b")).filter("a <> b").distinct()
        new = stored(new, job)
        state = [e.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first() for e in (edges, new)]
        if state[0] == state[1]:
            break
        edges = new
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
