"""Intermediate tables in the cluster's shared folder, where they outlive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Spark and Python each hold a batch of rows more than once while it passes between them.
BATCH_BYTES = 8 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as a table and returns a frame that reads it, which also cuts the lineage."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, job: str, buckets: int) -> DataFrame:
    """As ``stored``, with rows laid out by ``key``: joins on it then move only the other side."""
    spark, name = df.sparkSession, f"{job}_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", run_folder(spark, job)).saveAsTable(name)
    return spark.table(name)


class Latest:
    """Keeps only the last of a series of tables, each of which is made from the one before."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self.path = spark, job, None

    def store(self, df: DataFrame) -> DataFrame:
        before, self.path = self.path, run_folder(self.spark, self.job)
        df.write.parquet(self.path)
        if before:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        return self.spark.read.schema(df.schema).parquet(self.path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Lets Spark delete shuffle files when their action ends, not when the driver next collects garbage."""
    return _setting(spark, _CLEANUP, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Lets actions pass rows to Python in batches of about ``BATCH_BYTES``, however long the rows are."""
    return _setting(spark, _BATCH, str(BATCH_BYTES))
