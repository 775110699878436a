"""Keeps the raw topic's samples for good: a typed history by date, each sample once.

A producer that retries sends a record again at a later offset, with the same
key, text and time. Such a copy has the same date as the first, so each
micro-batch is compared only with the history of its own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import utc_date
from fleetpulse.operators import ingest
from fleetpulse.sources.tables import read_records

SAMPLE = ["partition", "key", "record_ts", "digest"]
COLUMNS = ["partition", "offset", "date", "key", "record_ts", "host", "metric_name", "value", "timestamp"]

HISTORY = ("partition INT, offset BIGINT, key STRING, record_ts TIMESTAMP, digest STRING, host STRING, metric_name STRING, "
           "value DOUBLE, timestamp BIGINT, date DATE, batch_id BIGINT")


def history(spark: SparkSession, root: str) -> DataFrame:
    """All samples; filters on ``date`` choose the files."""
    return spark.read.schema(HISTORY).parquet(f"{root}/history")


def rejected(spark: SparkSession, root: str) -> DataFrame:
    """The records that were set aside, with the reason; copies of a record are one."""
    return spark.read.parquet(f"{root}/quarantine").drop("batch_id").distinct()


def _archive_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = ingest.with_reason(ingest.parse_metrics(batch.withColumn("_text", F.col("value")), "_text")).persist()
        try:
            staged.filter("reason is not null").select(
                "partition", "offset", "key", F.col("_text").alias("value"), "record_ts", "reason"
            ).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
            accepted = staged.filter("reason is null").withColumn("digest", F.sha2("_text", 256)).withColumn(
                "date", utc_date(F.col("record_ts")))
            days = [r[0] for r in accepted.select("date").distinct().collect()]
            first = F.min(F.struct("offset", "host", "metric_name", "value", "timestamp")).alias("_first")
            new = accepted.groupBy(*SAMPLE, "date").agg(first).select(*SAMPLE, "date", "_first.*")
            if batch_id:
                known = history(spark, root).filter(F.col("date").isin(days) & (F.col("batch_id") < batch_id))
                new = new.join(known.select(*SAMPLE), SAMPLE, "left_anti")
            new.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(f"{root}/history")
        finally:
            staged.unpersist()
    return write


def start_archive(spark: SparkSession, source, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Starts the archive over the raw stream, by default every minute; returns the running query.

    A batch that runs again after a stop overwrites its own files.
    """
    return (
        read_records(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger).writeStream
        .foreachBatch(_archive_batch(root)).option("checkpointLocation", f"{root}/_checkpoints/archive")
        .trigger(**(trigger or {"processingTime": "1 minute"})).start()
    )


def archive_raw_stream(spark: SparkSession, source, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archives what is available now; the whole history."""
    start_archive(spark, source, root, {"availableNow": True}, max_files_per_trigger).awaitTermination()
    return history(spark, root).select(*COLUMNS)
