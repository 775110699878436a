"""Jobs of the analytics engine replayed in batch: windows, lateness, changelog, summaries, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import floor_time, from_epoch_millis, is_valid_sample, round2
from fleetpulse.operators import alerts, changelog, ingest, lateness, windows
from fleetpulse.operators.points import upsert
from fleetpulse.schemas import MEASUREMENT
from fleetpulse.session import run_folder
from fleetpulse.settings import setting
from fleetpulse.sources.sinks import read_points_table, write_points_table, write_table
from fleetpulse.sources.tables import read_table

STAT_COLUMNS = ("count", "sum", "min", "max", "avg")


def _accepted(spark: SparkSession, tables_dir: str, table: str = "raw_metrics") -> DataFrame:
    return ingest.accepted_records(read_table(spark, tables_dir, table))


def _marked(spark: SparkSession, tables_dir: str, size: int, grace: int, bucket_size: int,
            table: str = "raw_metrics") -> DataFrame:
    """Accepted records marked by the lateness rule.

    The rule reads its input twice: three columns for the maxima of offset
    buckets, and all for the running maximum. The bound records are written
    once for that, so the JSON text is read and parsed in one pass.
    """
    parsed = ingest.parse_metrics(read_table(spark, tables_dir, table))
    rows = ingest.keyed(ingest.valid_metrics(parsed)).select(
        "partition", "offset", "key", "group_key", "record_ts", "host", "metric_name", "value"
    )
    bound = spark.read.schema(rows.schema).parquet(write_table(rows, run_folder(spark, "bound")))
    return lateness.mark_late(bound, size, grace, bucket_size, tasks=lateness.tasks_for(spark, bound.count()))


def _stats_out(stats: DataFrame, host_col: str = "group_key") -> DataFrame:
    return stats.select(F.col(host_col).alias("host"), "window_start", "window_end", *STAT_COLUMNS)


def window_stats(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Per host key and window of record time over all accepted records; no grace rule."""
    return _stats_out(windows.window_stats(_accepted(spark, tables_dir), size_seconds))


def window_stats_floor_max(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """As :func:`window_stats`, with all-negative windows reporting a maximum of 0."""
    return _stats_out(windows.window_stats(_accepted(spark, tables_dir), size_seconds, floor_max=True))


def window_stats_by_metric(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Per host key, metric name and window, so a host's metrics do not blend."""
    stats = windows.window_stats(_accepted(spark, tables_dir), size_seconds, keys=("group_key", "metric_name"))
    return stats.select(F.col("group_key").alias("host"), "metric_name", "window_start", "window_end", *STAT_COLUMNS)


def window_stats_payload_time(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Windows on the sample's own timestamp; samples without one, or with one outside the years 1 to 9999, are left out."""
    accepted = _accepted(spark, tables_dir).filter(F.col("timestamp").isNotNull())
    timed = accepted.withColumn("event_time", from_epoch_millis(F.col("timestamp"))).filter("event_time is not null")
    return _stats_out(windows.window_stats(timed, size_seconds, time_col="event_time"))


def window_stats_samples(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Windows per host over the typed sample table, on each sample's timestamp."""
    samples = read_table(spark, tables_dir, "metric_samples")
    valid = samples.filter(
        is_valid_sample(F.col("host"), F.col("metric_name"), F.col("value")) & F.col("timestamp").isNotNull()
    ).withColumn("event_time", from_epoch_millis(F.col("timestamp"))).filter("event_time is not null")
    return _stats_out(windows.window_stats(valid, size_seconds, keys=("host",), time_col="event_time"), "host")


def window_first_labels(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """The payload labels of each window's first record, which label its outputs."""
    labels = windows.first_labels(_accepted(spark, tables_dir), size_seconds)
    return labels.select(F.col("group_key").alias("host"), "window_start", "first_partition",
                         "first_offset", "first_host", "metric")


def _valid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = read_table(spark, tables_dir, "metric_samples")
    return samples.filter(is_valid_sample(F.col("host"), F.col("metric_name"), F.col("value")))


def overall_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One accumulator over all valid samples, zeros when none is valid."""
    return windows.overall_stats(_valid_samples(spark, tables_dir)).select("count", "sum", "avg", "min", "max")


def host_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulator per host text over the whole sample table."""
    return windows.overall_stats(_valid_samples(spark, tables_dir), keys=("host",)).select(
        "host", "count", "sum", "avg", "min", "max"
    )


def late_records(spark: SparkSession, tables_dir: str, size_seconds: int = 60, grace_seconds: int = 10,
                 bucket_size: int = lateness.DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Accepted records that arrived after their window closed (window end + grace <= stream time)."""
    marked = _marked(spark, tables_dir, size_seconds, grace_seconds, bucket_size)
    return marked.filter(F.col("is_late")).select(
        "partition", "offset", "key", "record_ts", "window_start", "window_end", "stream_time"
    )


def late_arrival_report(spark: SparkSession, tables_dir: str, size_seconds: int = 60, grace_seconds: int = 10,
                        bucket_size: int = lateness.DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Stream health per source partition and hour of record time.

    For accepted records: how many arrived, how many arrived after their
    window closed, their share, and the largest delay of a late record behind
    its partition's stream time, in seconds. A partition whose late share or
    delay grows is falling behind, or its producers' clocks are drifting.
    """
    marked = _marked(spark, tables_dir, size_seconds, grace_seconds, bucket_size)
    delay = (F.unix_micros(F.col("stream_time")) - F.unix_micros(F.col("record_ts"))) / F.lit(1_000_000.0)
    report = marked.groupBy("partition", floor_time(F.col("record_ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("is_late")).alias("late"),
        F.max(F.when(F.col("is_late"), delay)).alias("max_delay_seconds"),
    )
    return report.select(
        "partition", "hour", "accepted", "late",
        (F.col("late") / F.col("accepted")).alias("late_share"), "max_delay_seconds",
    )


def on_time_windows(spark: SparkSession, tables_dir: str, size_seconds: int = 60, grace_seconds: int = 10,
                    bucket_size: int = lateness.DEFAULT_BUCKET_SIZE, with_label: bool = False,
                    table: str = "raw_metrics") -> DataFrame:
    """Final statistics per host key and window over on-time accepted records.

    ``with_label`` adds ``metric``, the first record's metric name, and
    ``record_ts``, the greatest record time.
    """
    ontime = lateness.on_time(_marked(spark, tables_dir, size_seconds, grace_seconds, bucket_size, table))
    aggs = windows.stat_columns(F.col("value"))
    if with_label:
        aggs += [F.min_by(F.col("metric_name"), F.struct("partition", "offset")).alias("metric"),
                 F.max("record_ts").alias("record_ts")]
    stats = ontime.groupBy("group_key", "window_start", "window_end").agg(*aggs)
    return windows.with_avg(stats).withColumnRenamed("group_key", "host")


def window_status(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Breach status and severity of each window from its final on-time statistics."""
    stats = on_time_windows(spark, tables_dir)
    return stats.select(
        "host", "window_start", "window_end", "count", "avg", "min", "max",
        alerts.status(F.col("avg"), threshold).alias("status"),
        alerts.severity(F.col("avg")).alias("severity"),
    )


def severity_changes(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Windows whose final severity differs from the same host's previous window with data.

    An alert-noise report: a host that flaps between levels shows many rows,
    one that stays critical shows one. A host's first window has no previous
    window and is not listed. The window function runs over per-window rows,
    at most one per host and minute, so a busy host adds windows, not rows.
    """
    status = window_status(spark, tables_dir, threshold)
    previous = Window.partitionBy("host").orderBy("window_start")
    staged = status.select(
        "host", "window_start", "severity", "avg",
        F.lag("window_start").over(previous).alias("previous_window_start"),
        F.lag("severity").over(previous).alias("previous_severity"),
    )
    changed = staged.filter(F.col("previous_severity").isNotNull() & (F.col("severity") != F.col("previous_severity")))
    return changed.select("host", "window_start", "previous_window_start", "previous_severity", "severity", "avg")


def silent_hosts(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Gaps in each host's data: runs of windows without an accepted sample between two that have one.

    One row per gap: the host, when the silence began (the end of the last
    window with data) and ended (the start of the next one), and how many
    windows it spans. A stopped agent shows a long gap; an idle host none.
    Like the severity report, the window function runs over per-window rows.
    """
    stats = windows.window_stats(_accepted(spark, tables_dir), size_seconds)
    previous = Window.partitionBy("group_key").orderBy("window_start")
    staged = stats.select(
        F.col("group_key").alias("host"), "window_start",
        F.lag("window_end").over(previous).alias("silent_from"),
    )
    gaps = staged.filter(F.col("silent_from") < F.col("window_start"))
    span = (F.unix_micros(F.col("window_start")) - F.unix_micros(F.col("silent_from"))) / F.lit(int(size_seconds) * 1_000_000)
    return gaps.select("host", "silent_from", F.col("window_start").alias("silent_until"),
                       span.cast("bigint").alias("empty_windows"))


def breaching_windows(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """The on-time windows whose final average is above the threshold, and how badly."""
    status = window_status(spark, tables_dir, threshold)
    return status.filter(F.col("status") == "BREACH").select(
        "host", "window_start", "window_end", "count", "avg", "min", "max", "severity"
    )


def breaching_hosts_per_window(spark: SparkSession, tables_dir: str,
                               threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Per window: hosts reporting, hosts breaching and hosts critical."""
    status = window_status(spark, tables_dir, threshold)
    return status.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count(F.when(F.col("status") == "BREACH", 1)).alias("breaching"),
        F.count(F.when(F.col("severity") == "CRITICAL", 1)).alias("critical"),
    )


def summaries(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """The final summary of each on-time window as the engine publishes it."""
    stats = on_time_windows(spark, tables_dir, with_label=True)
    return stats.select("host", "window_start", "window_end", "metric", *alerts.summary_columns(threshold))


def alerts_final(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """One alert per window whose final on-time average exceeds the threshold."""
    stats = alerts.breaches(on_time_windows(spark, tables_dir, with_label=True), threshold)
    cols = alerts.alert_columns(threshold)
    return stats.select(cols[0], "host", "window_start", "window_end", "metric", *cols[1:])


def _updates(spark: SparkSession, tables_dir: str, size: int = 60, grace: int = 10,
             bucket_size: int = lateness.DEFAULT_BUCKET_SIZE) -> DataFrame:
    """The changelog; it reads the on-time records twice, so these are written once."""
    ontime = lateness.on_time(_marked(spark, tables_dir, size, grace, bucket_size))
    stored = spark.read.schema(ontime.schema).parquet(write_table(ontime, run_folder(spark, "on-time")))
    return changelog.window_updates(stored, tasks=lateness.tasks_for(spark, stored.count()))


def window_updates(spark: SparkSession, tables_dir: str, size_seconds: int = 60, grace_seconds: int = 10,
                   bucket_size: int = lateness.DEFAULT_BUCKET_SIZE) -> DataFrame:
    """The running statistics of each record's window after adding it, for on-time records."""
    updates = _updates(spark, tables_dir, size_seconds, grace_seconds, bucket_size)
    return updates.select("partition", "offset", F.col("group_key").alias("host"), "window_start",
                          "window_end", "metric", *STAT_COLUMNS)


def window_updates_per_second(spark: SparkSession, tables_dir: str, size_seconds: int = 60,
                              grace_seconds: int = 10,
                              bucket_size: int = lateness.DEFAULT_BUCKET_SIZE) -> DataFrame:
    """The changelog as a one-second commit emits it: the last update per window and second."""
    updates = _updates(spark, tables_dir, size_seconds, grace_seconds, bucket_size)
    kept = changelog.last_update_per_second(updates)
    return kept.select("partition", "offset", "emit_second", F.col("group_key").alias("host"),
                       "window_start", "metric", *STAT_COLUMNS)


def _summary_message_rows(updates: DataFrame, threshold: float) -> DataFrame:
    value = alerts.summary_message(F.col("group_key"), F.col("metric"), F.col("avg"), F.col("min"),
                                   F.col("max"), F.col("count"), threshold)
    return updates.select("partition", "offset", "window_start", F.col("group_key").alias("key"),
                          value.alias("value"))


def _alert_message_rows(updates: DataFrame, threshold: float) -> DataFrame:
    value = alerts.alert_message(F.col("group_key"), F.col("metric"), F.col("avg"), threshold)
    return alerts.breaches(updates, threshold).select(
        "partition", "offset", "window_start", F.col("group_key").alias("key"), value.alias("value")
    )


def summary_messages(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Writes one keyed JSON summary message per window update and returns them."""
    rows = _summary_message_rows(_updates(spark, tables_dir), threshold)
    path = write_table(rows, run_folder(spark, "summary-messages"))
    return spark.read.parquet(path)


def alert_messages(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Writes one keyed JSON alert message per breaching window update and returns them."""
    rows = _alert_message_rows(_updates(spark, tables_dir), threshold)
    path = write_table(rows, run_folder(spark, "alert-messages"))
    return spark.read.parquet(path)


def breach_alarms(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """The readable alarm line of every breaching window update, with the position of the record that caused it."""
    host = F.col("group_key")
    return alerts.breaches(_updates(spark, tables_dir), threshold).select(
        "partition", "offset", host.alias("host"), alerts.alarm_text(host, F.col("avg")).alias("alarm")
    )


def analyze_metrics_batch(spark: SparkSession, tables_dir: str, window_seconds=None, threshold=None,
                          grace_seconds=None, bucket_size: int = lateness.DEFAULT_BUCKET_SIZE,
                          output_dir: str | None = None) -> DataFrame:
    """The engine as a batch replay.

    Reads raw records with the envelope schema, quarantines rejected records
    with their reason, reports late records, writes the final summaries and
    the alerts of breaching windows, and returns the summaries with severity.
    Parsing, validation, the dedupe and the lateness rule run once, in one
    shuffle by source position: every record is written with its reason and
    lateness, and that table, which also cuts the lineage, feeds the
    quarantine, the late records, the summaries and the alerts.
    """
    size = setting(window_seconds, 60)
    limit = setting(threshold, alerts.THRESHOLD)
    grace = setting(grace_seconds, lateness.GRACE_SECONDS)
    out = output_dir or run_folder(spark, "engine")
    raw = read_table(spark, tables_dir, "raw_metrics")
    classified = ingest.with_reason(ingest.parse_metrics(raw.withColumn("_text", F.col("value")), "_text"))
    # The raw text is kept only where it is needed, on rejected records.
    rows = classified.select(
        "partition", "offset", "key", "record_ts", "reason", "host", "metric_name", "value",
        F.when(F.col("reason").isNotNull(), F.col("_text")).alias("text"),
    )
    marked_path = write_table(
        lateness.mark_late(rows, size, grace, bucket_size, accepted_when=F.col("reason").isNull(),
                           tasks=lateness.tasks_for(spark, raw.count())),
        f"{out}/records",
    )
    marked = spark.read.parquet(marked_path)
    write_table(marked.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", F.col("text").alias("value"), "record_ts", "reason"
    ), f"{out}/quarantine")
    accepted = marked.filter(F.col("reason").isNull())
    write_table(accepted.filter(F.col("is_late")).select(
        "partition", "offset", "key", "record_ts", "window_start", "window_end", "stream_time"
    ), f"{out}/late")

    ontime = lateness.on_time(accepted)
    stats = windows.with_avg(ontime.groupBy(F.col("key").alias("group_key"), "window_start", "window_end").agg(
        *windows.stat_columns(F.col("value")),
        F.min_by(F.col("metric_name"), F.struct("partition", "offset")).alias("metric"),
    ))
    final = stats.select(
        F.col("group_key").alias("host"), "window_start", "window_end", "metric",
        *alerts.summary_columns(limit), alerts.severity(F.col("avg")).alias("severity"),
    )
    summaries_path = write_table(final, f"{out}/summaries")
    result = spark.read.parquet(summaries_path)
    # Status and severity were decided on the unrounded average, so the alerts
    # come from the written summaries without aggregating again.
    alert_rows = result.filter(F.col("status") == F.lit(alerts.STATUS_BREACH)).select(
        F.lit(alerts.ALERT_TYPE).alias("type"), "host", "window_start", "window_end", "metric",
        "avg", F.lit(float(limit)).alias("threshold"), "severity",
    )
    write_table(alert_rows, f"{out}/alerts")
    return result


def backfill_points_from_raw(spark: SparkSession, tables_dir: str, threshold: float = alerts.THRESHOLD,
                             output_dir: str | None = None) -> DataFrame:
    """Rebuilds the dashboard's points from raw history, one per engine update at its record time.

    Points with equal host, status and time collapse to the update latest in
    arrival order. The points table is written partitioned by date.
    """
    updates = _updates(spark, tables_dir)
    points = updates.select(
        F.lit(MEASUREMENT).alias("measurement"),
        F.col("group_key").alias("host"),
        alerts.status(F.col("avg"), threshold).alias("status"),
        F.col("record_ts").alias("time"),
        round2(F.col("avg")).alias("avg"), round2(F.col("min")).alias("min"), round2(F.col("max")).alias("max"),
        "count", "window_start", "partition", "offset",
    )
    stored = upsert(points, order=["partition", "offset"], carry=["window_start"])
    path = write_points_table(stored, output_dir or run_folder(spark, "points"))
    return read_points_table(spark, path).select("host", "status", "time", "window_start",
                                                  "avg", "min", "max", "count")


def classify_windows(samples: DataFrame, size_seconds: int = 60, threshold: float = alerts.THRESHOLD,
                     key_col: str = "group_key", time_col: str = "record_ts") -> DataFrame:
    """The engine's minimum slice over any keyed samples: windows with status and severity.

    Samples without a key or with a value that is null, NaN or infinite are left out.
    """
    from fleetpulse.functions import is_finite

    kept = samples.filter(F.col(key_col).isNotNull() & is_finite(F.col("value")))
    stats = windows.window_stats(kept, size_seconds, keys=(key_col,), time_col=time_col)
    return stats.select(
        key_col, "window_start", "window_end", "count", "avg", "min", "max",
        alerts.status(F.col("avg"), threshold).alias("status"),
        alerts.severity(F.col("avg")).alias("severity"),
    )


def late_samples(records: DataFrame, size_seconds: int = 60, grace_seconds: int = 10,
                 bucket_size: int = lateness.DEFAULT_BUCKET_SIZE) -> DataFrame:
    """The lateness rule over any keyed records with partition and offset; copies are kept.

    Records without a key or with a value that is null, NaN or infinite are left out.
    """
    from fleetpulse.functions import is_finite

    kept = records.filter(F.col("key").isNotNull() & is_finite(F.col("value")))
    marked = lateness.mark_late(kept, size_seconds, grace_seconds, bucket_size, dedupe=False)
    return marked.filter(F.col("is_late"))
