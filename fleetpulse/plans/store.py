"""Jobs of the points sink and the time-series store: conversion, upserts, export, series views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import instant_lit
from fleetpulse.operators import ingest, lineproto, points, series
from fleetpulse.operators.alerts import band
from fleetpulse.schemas import MEASUREMENT, POINT_FIELDS
from fleetpulse.session import run_folder
from fleetpulse.sources.sinks import read_points_table, write_points_table, write_table, write_text
from fleetpulse.sources.tables import read_table

#: The period the bundled history covers; the replayed range queries default to it.
HISTORY_START = "2026-03-02T06:00:00Z"
HISTORY_END = "2026-03-02T12:00:00Z"

POINT_COLUMNS = ("measurement", "host", "status", "time", *POINT_FIELDS)


def _summary_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points.summary_points(read_table(spark, tables_dir, "summary_records"))


def rejected_summary_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the summary records the sink cannot read as JSON as a quarantine table."""
    records = read_table(spark, tables_dir, "summary_records")
    bound = points.bind_summary(records.withColumn("_text", F.col("value")), "_text")
    skipped = bound.filter(~F.col("readable")).select("partition", "offset", "key", "value", "record_ts")
    path = write_table(ingest.distinct_records(skipped), run_folder(spark, "summary-quarantine"))
    return spark.read.parquet(path)


def to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct readable summary record as a point at its record time."""
    converted = _summary_points(spark, tables_dir).filter(F.col("readable"))
    return ingest.distinct_records(converted.select("partition", "offset", *POINT_COLUMNS))


def sink_points_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The sink as a batch replay: readable records stored as points, later offsets winning.

    Unreadable records are written aside; the points table is partitioned by date.
    """
    out = output_dir or run_folder(spark, "sink")
    records = read_table(spark, tables_dir, "summary_records")
    converted = points.summary_points(records.withColumn("_text", F.col("value")), "_text")
    write_table(
        ingest.distinct_records(
            converted.filter(~F.col("readable")).select("partition", "offset", "key", "value", "record_ts")
        ),
        f"{out}/quarantine",
    )
    readable = converted.filter(F.col("readable"))
    stored = points.upsert(readable, order=["offset", "partition"])
    path = write_points_table(stored, f"{out}/points")
    return read_points_table(spark, path).select(*POINT_COLUMNS)


def point_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_writes")


def upsert_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket's stored state: one row per point identity, fields from its latest write."""
    return points.stored_points(point_writes(spark, tables_dir)).select(
        *POINT_COLUMNS, "window_start", "write_seq"
    )


def line_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the stored points as text lines in the store's line format and returns the lines."""
    stored = points.stored_points(point_writes(spark, tables_dir))
    path = write_text(lineproto.to_line_protocol(stored), run_folder(spark, "lines"))
    return spark.read.text(path).withColumnRenamed("value", "line")


def point_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field of each stored point as its own series row."""
    return points.to_series(points.stored_points(point_writes(spark, tables_dir)))


def pivot_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long series turned back into one wide row per point."""
    return points.pivot_fields(point_series(spark, tables_dir))


def threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's colour band of each stored point's average."""
    stored = points.stored_points(point_writes(spark, tables_dir))
    return stored.filter(F.col("measurement") == MEASUREMENT).select(
        "host", "status", "time", "avg", band(F.col("avg")).alias("band")
    )


def _server_series(spark: SparkSession, tables_dir: str, fields=None) -> DataFrame:
    long = point_series(spark, tables_dir)
    return points.select_series(long, MEASUREMENT, fields)


def points_in_range(spark: SparkSession, tables_dir: str, field: str = "avg",
                    start: str = "2026-03-02T11:45:00Z", stop: str = HISTORY_END) -> DataFrame:
    """One field's series of the server-metrics measurement within ``[start, stop)``."""
    long = _server_series(spark, tables_dir, [field])
    ranged = points.time_range(long, instant_lit(start), instant_lit(stop))
    return ranged.select("host", "status", "time", "field", "value")


def downsample_mean(spark: SparkSession, tables_dir: str, every_seconds: int = 60,
                    start: str = HISTORY_START, stop: str = HISTORY_END) -> DataFrame:
    """Mean of each series per bucket, stamped with the bucket end."""
    long = _server_series(spark, tables_dir)
    return series.downsample(long, every_seconds, start, stop).select("host", "status", "field", "time", "value")


def downsample_gap_filled(spark: SparkSession, tables_dir: str, every_seconds: int = 60,
                          start: str = HISTORY_START, stop: str = HISTORY_END) -> DataFrame:
    """The bucketed means with every empty bucket present as a null."""
    long = _server_series(spark, tables_dir)
    filled = series.downsample(long, every_seconds, start, stop, create_empty=True)
    return filled.select("host", "status", "field", "time", "value")


def last_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value and its time for every series."""
    return series.last_per_series(_server_series(spark, tables_dir)).select("host", "status", "field", "time", "value")


def count_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored points in every series."""
    return series.count_per_series(_server_series(spark, tables_dir))


def sum_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of values in every series."""
    return series.sum_per_series(_server_series(spark, tables_dir))


def latest_points_per_series(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Newest ``n`` wide points of each host-and-status series, ranked newest first."""
    stored = points.stored_points(point_writes(spark, tables_dir))
    server = stored.filter(F.col("measurement") == MEASUREMENT)
    newest = series.latest_n(server, ("host", "status"), n)
    return newest.select("host", "status", F.col("rank").cast("int").alias("rank"), "time", *POINT_FIELDS)
