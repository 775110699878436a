"""Per-series queries over the long form: downsampling, gap filling, latest, counts, sums.

A series is one (tag set, field) combination. Buckets are epoch-aligned and
stamped with their end, clipped to the range stop.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import floor_time
from fleetpulse.functions.timecols import instant_lit, utc_instant
from fleetpulse.operators.points import time_range

SERIES = ("host", "status", "field")


def downsample(
    long: DataFrame,
    every_seconds: int,
    start,
    stop,
    keys: Sequence[str] = SERIES,
    create_empty: bool = False,
    value_col: str = "value",
) -> DataFrame:
    """Unweighted mean per series and bucket of ``every_seconds`` within ``[start, stop)``.

    With ``create_empty`` every bucket of the range appears for each series
    that has a point in range, with a null value when the bucket is empty.
    Each bucket with points brings the empty ones up to the next, so the points
    are read once.
    """
    start_at, stop_at = utc_instant(start), utc_instant(stop)
    ranged = time_range(long, instant_lit(start_at), instant_lit(stop_at))
    means = ranged.groupBy(*keys, floor_time(F.col("time"), every_seconds).alias("_bucket")).agg(F.avg(value_col).alias(value_col))
    if create_empty:
        step = F.make_dt_interval(secs=F.lit(every_seconds))
        order = Window.partitionBy(*keys).orderBy("_bucket")
        first, last = _floor(start_at, every_seconds), _floor(stop_at - _dt.timedelta(microseconds=1), every_seconds)
        opens = F.when(F.lag("_bucket").over(order).isNull(), instant_lit(first)).otherwise(F.col("_bucket"))
        ends = F.coalesce(F.lead("_bucket").over(order) - step, instant_lit(last))
        means = means.withColumn("_opens", opens).withColumn("_ends", ends).select(
            *keys, F.explode(F.sequence("_opens", "_ends", step)).alias("_at"), "_bucket", value_col
        ).select(*keys, F.col("_at").alias("_bucket"), F.when(F.col("_at") == F.col("_bucket"), F.col(value_col)).alias(value_col))
    end = F.timestamp_micros(F.unix_micros("_bucket") + F.lit(int(every_seconds) * 1_000_000))
    return means.select(*keys, F.least(end, instant_lit(stop_at)).alias("time"), value_col)


def _floor(moment: _dt.datetime, seconds: int) -> _dt.datetime:
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (moment - epoch) // _dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return epoch + _dt.timedelta(microseconds=micros - micros % step)


def last_per_series(long: DataFrame, keys: Sequence[str] = SERIES, value_col: str = "value") -> DataFrame:
    """The latest value of each series and its time."""
    return long.groupBy(*keys).agg(
        F.max("time").alias("time"), F.max_by(F.col(value_col), F.col("time")).alias(value_col)
    )


def count_per_series(long: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return long.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"))


def sum_per_series(long: DataFrame, keys: Sequence[str] = SERIES, value_col: str = "value") -> DataFrame:
    return long.groupBy(*keys).agg(F.sum(value_col).alias("total"))


def latest_n(df: DataFrame, keys: Sequence[str], n: int = 20,
             order: Sequence[str] = ("time",), rank_col: str = "rank") -> DataFrame:
    """The ``n`` newest rows per group, newest first, ranked from 1.

    The limit is per group, not overall; the optimizer applies it on both
    sides of the shuffle, so a hot group ships at most ``n`` rows per task.
    """
    newest = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return df.withColumn(rank_col, F.row_number().over(newest)).filter(F.col(rank_col) <= n)
