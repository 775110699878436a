"""Writers. Every writer targets a folder of its own, so a rerun never mixes outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import ENVELOPE
from fleetpulse.sources.folders import exists, move

#: Partitions of a record folder written in place of a topic.
DEFAULT_TOPIC_PARTITIONS = 12


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """Writes ``df`` as Parquet; returns ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_points_table(points: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Stores points partitioned by UTC date, so time ranges prune whole folders."""
    dated = points.withColumn("date", F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("time"))))
    return write_table(dated, path, partition_by=["date"], mode=mode)


def read_points_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("date")


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Writes the single string column of ``lines`` as UTF-8 text files."""
    lines.write.mode(mode).text(path)
    return path


def as_records(keyed: DataFrame, partitions: int = DEFAULT_TOPIC_PARTITIONS, row: Column | None = None) -> DataFrame:
    """Gives (key, value) rows the envelope a topic would: partition by key hash, offset, record time.

    The time is the column ``record_ts`` if there is one, else now. Offsets are
    the column ``row``; without it they are unique and increase within each writing task,
    as concurrent producers interleave on a real topic.
    """
    return keyed.select(
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        (F.col("record_ts") if "record_ts" in keyed.columns else F.current_timestamp()).alias("record_ts"),
        F.pmod(F.hash(F.col("key")), F.lit(int(partitions))).cast("int").alias("partition"),
        (F.monotonically_increasing_id() if row is None else row).alias("offset"),
    )


#: Offsets of micro-batch b start at b << BATCH_OFFSET_BITS, which leaves room for a batch a second over a
#: hundred years, and for 2 billion records in each.
BATCH_OFFSET_BITS = 31


def batch_records(keyed: DataFrame, batch_id: int, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """The records of micro-batch ``batch_id``, with offsets that follow those of all earlier batches.

    Records are numbered without gaps, whatever the number of tasks: each task
    starts where the counts of those before it end. ``keyed`` must be read or
    mapped from files without a shuffle, so that tasks hold the same rows twice.
    """
    placed = keyed.withColumn("_task", F.spark_partition_id())
    counts = placed.groupBy("_task").count().orderBy("_task").collect()  # one row for each task
    starts, total = [], 0
    for task, count in counts:
        starts.append((task, total))
        total += count
    if total >= 1 << BATCH_OFFSET_BITS:
        raise ValueError(f"a micro-batch of {total} records has more than its offsets can number")
    first = keyed.sparkSession.createDataFrame(starts, "_task INT, _first BIGINT")
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = placed.withColumn("_row", row).join(F.broadcast(first), "_task")
    records = as_records(numbered.drop("_task"), partitions, row=F.col("_first") + F.col("_row"))
    return records.withColumn("offset", F.lit(int(batch_id) << BATCH_OFFSET_BITS) + F.col("offset"))


def publish_batch(keyed: DataFrame, target: str | dict, batch_id: int,
                  partitions: int = DEFAULT_TOPIC_PARTITIONS) -> None:
    """Publishes one micro-batch to a record folder, where it appears whole and once, or to a Kafka topic.

    A folder that already has the batch keeps it, so a batch that is run
    again after a stop doesn't reach readers twice. A topic may get it twice.
    """
    if isinstance(target, dict):
        publish_records(keyed, target)
        return
    spark, name = keyed.sparkSession, f"batch_id={int(batch_id)}"
    if exists(spark, f"{target}/{name}"):
        return
    staged = f"{target}/_staged/{name}"
    write_table(batch_records(keyed, batch_id, partitions), staged, mode="overwrite")
    move(spark, staged, f"{target}/{name}")


def publish_records(keyed: DataFrame, target: str | dict, mode: str = "errorifexists",
                    partitions: int = DEFAULT_TOPIC_PARTITIONS) -> None:
    """Writes (key, value) records to a record folder, or to a Kafka topic given as options."""
    if isinstance(target, dict):
        keyed.select("key", "value").write.format("kafka").options(**target).save()
        return
    write_table(as_records(keyed, partitions), target, mode=mode)


def read_record_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(path)
