"""Keyed tumbling-window statistics and the plain accumulator.

The accumulator keeps count, sum, min and max and derives the average as
sum / count. Windows are epoch-aligned ``[start, start + size)`` intervals of
event time; empty windows have no row. Every aggregate here is a hash
aggregate with map-side combining, so a hot key costs one partial row per
map task rather than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import floor_time

WINDOW_SECONDS = 60


def window_start(ts: Column, size_seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` holding ``ts``."""
    return floor_time(ts, size_seconds)


def shift_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * 1_000_000))


def with_window(df: DataFrame, size_seconds: int = WINDOW_SECONDS, time_col: str = "record_ts") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` for the window of ``time_col``."""
    start = window_start(F.col(time_col), size_seconds)
    return df.withColumn("window_start", start).withColumn(
        "window_end", shift_seconds(F.col("window_start"), size_seconds)
    )


def stat_columns(value: Column) -> list[Column]:
    """count, sum, min and max of ``value``; nulls are skipped."""
    return [
        F.count(value).alias("count"),
        F.sum(value).alias("sum"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def with_avg(stats: DataFrame) -> DataFrame:
    """avg = sum / count, null for an empty group instead of an error."""
    return stats.withColumn("avg", F.try_divide(F.col("sum"), F.col("count")))


def window_stats(
    metrics: DataFrame,
    size_seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = ("group_key",),
    time_col: str = "record_ts",
    value_col: str = "value",
    floor_max: bool = False,
) -> DataFrame:
    """count, sum, min, max and avg per key and tumbling window of ``time_col``.

    ``floor_max`` reports ``greatest(max, 0.0)``, the form of an accumulator
    whose maximum starts at the smallest positive double.
    """
    start = window_start(F.col(time_col), size_seconds)
    stats = metrics.groupBy(*[F.col(k) for k in keys], start.alias("window_start")).agg(
        *stat_columns(F.col(value_col))
    )
    stats = with_avg(stats).withColumn("window_end", shift_seconds(F.col("window_start"), size_seconds))
    if floor_max:
        stats = stats.withColumn("max", F.greatest(F.col("max"), F.lit(0.0)))
    return stats


def overall_stats(metrics: DataFrame, keys: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """The accumulator over whole groups (or the whole input when ``keys`` is empty).

    With no keys there is exactly one row; an empty input gives count 0 and
    0.0 for sum, avg, min and max, never null.
    """
    value = F.col(value_col)
    grouped = metrics.groupBy(*keys) if keys else metrics.groupBy()
    stats = grouped.agg(*stat_columns(value))
    zero = F.lit(0.0)
    return stats.select(
        *keys,
        "count",
        F.coalesce(F.col("sum"), zero).alias("sum"),
        F.coalesce(F.try_divide(F.col("sum"), F.col("count")), zero).alias("avg"),
        F.coalesce(F.col("min"), zero).alias("min"),
        F.coalesce(F.col("max"), zero).alias("max"),
    )


def first_labels(
    metrics: DataFrame,
    size_seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = ("group_key",),
    time_col: str = "record_ts",
) -> DataFrame:
    """Per key and window, the record that arrived first and its payload labels.

    Arrival order is offset order within a partition. The record with the
    smallest offset is the first of its own partition, which is all that can
    be said when a window spans partitions; ties go to the lower partition.
    """
    start = window_start(F.col(time_col), size_seconds)
    first = F.min_by(
        F.struct("partition", "offset", "host", "metric_name"), F.struct("offset", "partition")
    )
    return metrics.groupBy(*keys, start.alias("window_start")).agg(first.alias("_first")).select(
        *keys,
        "window_start",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.host").alias("first_host"),
        F.col("_first.metric_name").alias("metric"),
    )
