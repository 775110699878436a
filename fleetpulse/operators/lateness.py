"""The engine's lateness rule, exactly, as a distributed prefix maximum.

Stream time advances record by record within each source partition: it is
the largest event time among accepted records of that partition at an offset
at or below the record's own. A record is late when its window's end plus
the grace period is at or before its stream time.

A running maximum over a whole source partition would sort it in one task.
Offsets are cut into buckets of ``bucket_size`` instead: one shuffle by
(partition, bucket), in as many tasks as the records need, gives each task
bounded work; the per-bucket maxima form a table of (offsets / bucket_size) rows whose exclusive prefix maximum is joined
back, and the running maximum inside each bucket finishes the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.windows import WINDOW_SECONDS, shift_seconds, window_start

GRACE_SECONDS = 10

#: Records that one task should hold; sorting and comparing them takes about 1.5 KB of memory each.
ROWS_PER_TASK = 1 << 18

#: Offsets per bucket: small against a task's records, so that hashing deals the buckets out evenly.
DEFAULT_BUCKET_SIZE = 1 << 14

BUCKET = "_offset_bucket"


def with_offset_bucket(df: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE, offset_col: str = "offset") -> DataFrame:
    """Adds the offset bucket column used to split source partitions."""
    size = int(bucket_size)
    offset = F.col(offset_col)
    return df.withColumn(BUCKET, ((offset - F.pmod(offset, F.lit(size))) / F.lit(size)).cast("bigint"))


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """Tasks for a shuffle of ``rows`` records; None leaves the number to Spark, if that gives small enough tasks.

    Spark sizes tasks by compressed bytes, which for records this short means millions in a task.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def shuffled(df: DataFrame, tasks: int | None, *by: str) -> DataFrame:
    """``df`` hash-partitioned by columns into ``tasks``, see :func:`tasks_for`."""
    return df.repartition(tasks, *by) if tasks else df.repartition(*by)


def partition_by_position(df: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE, dedupe: bool = True,
                          tasks: int | None = None) -> DataFrame:
    """Hash-partitions rows by (partition, offset bucket), dropping copies of a position.

    Copies share their offset and so their bucket: the dedupe and every later
    operator clustered on (partition, bucket) run without another exchange.
    """
    staged = shuffled(with_offset_bucket(df, bucket_size), tasks, "partition", BUCKET)
    return staged.distinct() if dedupe else staged


def with_stream_time(
    positioned: DataFrame,
    time_col: str = "record_ts",
    order_col: str = "offset",
    moves_time: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Adds ``stream_time`` to rows already partitioned by :func:`partition_by_position`.

    Only rows where ``moves_time`` holds advance stream time (all rows when it
    is omitted); the others are carried along and get the time of their position.
    ``earlier`` gives the ``clock`` that a ``partition`` had reached before these rows.
    """
    time = F.col(time_col) if moves_time is None else F.when(moves_time, F.col(time_col))
    bucket_max = positioned.groupBy("partition", BUCKET).agg(F.max(time).alias("_bucket_max"))
    before = Window.partitionBy("partition").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("partition", BUCKET, F.max("_bucket_max").over(before).alias("_before"))
    # A range frame takes in every row at the same offset, so kept copies of a
    # position share one stream time whatever order they arrive in.
    upto = Window.partitionBy("partition", BUCKET).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = positioned.withColumn("_upto", F.max(time).over(upto))
    timed = running.join(prefix, ["partition", BUCKET], "left")
    reached = [F.col("_upto"), F.col("_before")]
    if earlier is not None:
        timed = timed.join(earlier.select("partition", F.col("clock").alias("_clock")), "partition", "left")
        reached.append(F.col("_clock"))
    return timed.withColumn("stream_time", F.greatest(*reached)).drop("_upto", "_before", "_clock")


def mark_late(
    accepted: DataFrame,
    size_seconds: int = WINDOW_SECONDS,
    grace_seconds: int = GRACE_SECONDS,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    time_col: str = "record_ts",
    dedupe: bool = True,
    accepted_when: Column | None = None,
    earlier: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Records with ``window_start``, ``window_end``, ``stream_time`` and ``is_late``.

    ``dedupe`` drops copies of a (partition, offset) in the same shuffle. When
    ``accepted_when`` is given, the input may hold rejected records too: they
    travel through the same shuffle, do not move stream time and are never late.
    ``earlier`` is described at :func:`with_stream_time`, ``tasks`` at :func:`tasks_for`.
    """
    positioned = partition_by_position(accepted, bucket_size, dedupe, tasks)
    timed = with_stream_time(positioned, time_col, moves_time=accepted_when, earlier=earlier)
    start = window_start(F.col(time_col), size_seconds)
    timed = timed.withColumn("window_start", start).withColumn(
        "window_end", shift_seconds(F.col("window_start"), size_seconds)
    )
    closes = shift_seconds(F.col("window_end"), grace_seconds)
    late = closes <= F.col("stream_time")
    if accepted_when is not None:
        late = F.coalesce(accepted_when & late, F.lit(False))
    return timed.withColumn("is_late", late)


def on_time(marked: DataFrame) -> DataFrame:
    """Records that arrived before their window closed."""
    return marked.filter(~F.col("is_late"))
