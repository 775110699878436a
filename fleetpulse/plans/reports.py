"""Reports for people who run the fleet: capacity, incidents, alert thresholds and unusual windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import utc_date
from fleetpulse.operators import alerts, ingest, windows
from fleetpulse.operators.quantiles import exact_percentiles
from fleetpulse.plans.engine import on_time_windows, window_stats_by_metric
from fleetpulse.session import run_folder
from fleetpulse.sources.sinks import write_table
from fleetpulse.sources.tables import read_table

#: Candidates that the threshold study compares.
THRESHOLDS = (70.0, 75.0, 80.0, 85.0, 90.0, 95.0)


def _stored(df: DataFrame) -> DataFrame:
    path = write_table(df, run_folder(df.sparkSession, "report"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def daily_host_report(spark: SparkSession, tables_dir: str, table: str = "raw_metrics_days",
                      percents: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """Level and exact percentiles of each host's metrics per UTC date, with the average of the day before.

    It covers all accepted records, late ones included.
    """
    keys = ["host", "metric_name", "date"]
    accepted = ingest.accepted_records(read_table(spark, tables_dir, table))
    samples = _stored(accepted.select(F.col("group_key").alias("host"), "metric_name",
                                      utc_date(F.col("record_ts")).alias("date"), "value"))
    stats = windows.with_avg(samples.groupBy(*keys).agg(*windows.stat_columns(F.col("value"))))
    by_day = Window.partitionBy("host", "metric_name").orderBy("date")
    before = F.when(F.lag("date").over(by_day) == F.date_sub("date", 1), F.lag("avg").over(by_day))
    return stats.withColumn("previous_avg", before).join(exact_percentiles(samples, keys, percents, _stored), keys).select(
        *keys, F.col("count").alias("samples"), "avg", "min", *[f"p{p}" for p in percents], "max", "previous_avg")


def _runs(parts: DataFrame, *within: str) -> DataFrame:
    """Joins parts of one host that start where another ends."""
    order = Window.partitionBy(*within).orderBy("started")
    opens = F.coalesce((F.lag("ended").over(order) < F.col("started")).cast("int"), F.lit(1))
    return parts.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order)).groupBy(*within, "_run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("windows").alias("windows"),
        F.sum("samples").alias("samples"), F.sum("total").alias("total"), F.max("peak").alias("peak")).drop("_run")


def breach_incidents(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Unbroken runs of breaching windows of a host, with their length, weighted average, peak and severity.

    Runs are found within each date first and then joined across midnights, so
    a task orders a day of one host's windows, however long the history.
    """
    breaching = alerts.breaches(on_time_windows(spark, tables_dir), threshold)
    parts = breaching.select(
        "host", utc_date(F.col("window_start")).alias("date"), F.col("window_start").alias("started"),
        F.col("window_end").alias("ended"), F.lit(1).alias("windows"), F.col("count").alias("samples"),
        F.col("sum").alias("total"), F.col("avg").alias("peak"))
    return _runs(_runs(parts, "host", "date").drop("date"), "host").select(
        "host", "started", "ended", "windows", "samples", (F.col("total") / F.col("samples")).alias("avg"), "peak",
        alerts.severity(F.col("peak")).alias("severity"))


def threshold_study(spark: SparkSession, tables_dir: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """How many windows and hosts would have breached at each candidate threshold, from one pass over the windows.

    Windows are counted per host first, beside the host's greatest average,
    which tells at which candidates the host breaches.
    """
    avg, peak = F.col("avg"), F.col("peak")
    hosts = on_time_windows(spark, tables_dir).groupBy("host").agg(
        F.count("*").alias("all"), F.max(avg).alias("peak"),
        *[F.count_if(avg > F.lit(float(t))).alias(f"w{k}") for k, t in enumerate(thresholds)])
    totals = hosts.agg(F.sum("all").alias("all"), *[F.coalesce(F.sum(f"w{k}"), F.lit(0)).alias(f"w{k}") for k in range(len(thresholds))],
                       *[F.count_if(peak > F.lit(float(t))).alias(f"h{k}") for k, t in enumerate(thresholds)])
    rows = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"w{k}").alias("windows"), F.col(f"h{k}").alias("hosts"),
                     F.try_divide(f"w{k}", "all").alias("share")) for k, t in enumerate(thresholds)]
    return totals.select(F.inline(F.array(*rows)))


def unusual_windows(spark: SparkSession, tables_dir: str, minutes: int = 60, least_windows: int = 10,
                    deviations: float = 3.0) -> DataFrame:
    """Windows whose average leaves the recent level of the same host and metric.

    The level is the mean of the windows that start up to ``minutes`` before; at least ``least_windows`` are needed.
    A window is unusual when it is more than ``deviations`` standard deviations away.
    """
    stats = window_stats_by_metric(spark, tables_dir)
    recent = Window.partitionBy("host", "metric_name").orderBy(F.unix_seconds("window_start")).rangeBetween(-60 * int(minutes), -1)
    spread = F.stddev_pop("avg").over(recent)
    judged = stats.select(
        "host", "metric_name", "window_start", "avg", F.avg("avg").over(recent).alias("expected"),
        F.when(spread < 1e-6, 0.0).otherwise(spread).alias("spread"), F.count("avg").over(recent).alias("baseline_windows"))
    away = F.abs(F.col("avg") - F.col("expected")) > F.lit(float(deviations)) * F.col("spread") + 1e-6
    return judged.filter((F.col("baseline_windows") >= int(least_windows)) & away)
