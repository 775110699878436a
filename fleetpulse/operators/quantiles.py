"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that a group's values are counted in, in each round.
RANGES = 1024


def exact_percentiles(rows: DataFrame, keys: Sequence[str], percents: Sequence[int], stored: Callable[[DataFrame], DataFrame],
                      value_col: str = "value", ranges: int = RANGES) -> DataFrame:
    """For each group and percent p, the smallest value with at least p percent of the rows at or below it.

    No group is sorted or gathered. Its values are counted in equal ranges, then
    the range that holds the wanted rank is cut up again, until one value is
    left. Counts are combined before each exchange, so a group may hold any
    share of all rows. ``stored`` writes an intermediate table and returns a
    frame that reads it. Adds ``p<percent>`` to the ``keys``, which are never null.
    """
    counted = stored(rows.groupBy(*keys, F.col(value_col).alias("_v")).agg(F.count("*").alias("_n")))
    totals = counted.groupBy(*keys).agg(F.sum("_n").alias("_total"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranks = F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("_percent")
    wanted = stored(totals.select(*keys, "_lo", "_hi", "_total", ranks).withColumn(
        "_rank", F.ceil(F.col("_total") * F.col("_percent") / 100)).drop("_total"))
    while not wanted.filter("_lo < _hi").isEmpty():
        within = counted.join(wanted.filter("_lo < _hi"), list(keys)).filter("_v between _lo and _hi")
        # Halves keep the differences of very large values finite; those of the smallest numbers may be zero.
        share = F.try_divide(F.col("_v") / 2 - F.col("_lo") / 2, F.col("_hi") / 2 - F.col("_lo") / 2)
        part = F.least(F.floor(F.coalesce(share, (F.col("_v") > F.col("_lo")).cast("double")) * ranges), F.lit(ranges - 1))
        counts = within.groupBy(*keys, "_percent", "_rank", part.alias("_part")).agg(
            F.sum("_n").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        upto = Window.partitionBy(*keys, "_percent").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = counts.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_rank", F.col("_rank") - F.col("_upto") + F.col("_n"))
        found = placed.filter(F.col("_rank").between(F.lit(1), F.col("_n"))).select(*wanted.columns)
        wanted = stored(found.unionByName(wanted.filter("_lo = _hi")))
    return wanted.groupBy(*keys).agg(*[F.max(F.when(F.col("_percent") == p, F.col("_lo"))).alias(f"p{p}") for p in percents])
