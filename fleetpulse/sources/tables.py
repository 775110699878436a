"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schemas import ENVELOPE


#: Records per micro-batch read from a topic, across all its partitions, unless set.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 5_000_000

#: Bytes of landed files per micro-batch read from a folder, unless a file count is set.
DEFAULT_MAX_BYTES_PER_TRIGGER = 1 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a scan that yields fewer splits than ``min_partitions``, if that is given.

    A table stored as one large row group is read by one task, and the JSON
    binding before the first exchange would then run on one core. Such a
    scan is redistributed round-robin; a scan of many files or row groups
    already has enough splits and is returned as it is, with no exchange.
    Filters and projections still reach the scan below the redistribution.
    """
    if not min_partitions or df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def read_table(spark: SparkSession, folder: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Reads table ``name``; filters and projections on the result reach the Parquet scan."""
    return spread(spark.read.parquet(table_path(folder, name)), min_partitions)


def read_records(spark: SparkSession, source: str | dict, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyed records with the envelope columns key, value, record_ts, partition, offset.

    ``source`` is a Parquet folder, whose subfolders such as the batches of a
    publisher are read too, or Kafka options (``kafka.bootstrap.servers``
    and ``subscribe``), read from the earliest offset. The Kafka path needs
    the Kafka connector on the class path.
    """
    if isinstance(source, dict):
        reader = spark.readStream if streaming else spark.read
        options = {"startingOffsets": "earliest", **source}
        if streaming:
            options.setdefault("maxOffsetsPerTrigger", str(DEFAULT_MAX_OFFSETS_PER_TRIGGER))
        else:
            options.pop("maxOffsetsPerTrigger", None)
        raw = reader.format("kafka").options(**options).load()
        return raw.selectExpr(
            "CAST(key AS STRING) AS key",
            "CAST(value AS STRING) AS value",
            "timestamp AS record_ts",
            "partition",
            "offset",
        )
    if streaming:
        reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", str(DEFAULT_MAX_BYTES_PER_TRIGGER))
        return reader.parquet(source)
    return spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(source)
