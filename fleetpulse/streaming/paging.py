"""Tells the people on call when a host starts to breach and when it recovers, once each.

A notice can't be taken back, so a window counts only when nothing can change
it any more: when the clocks of all source partitions have closed it. One
partition that lags or is silent holds notices up. When the input has ended for
good, :func:`finish` sends those of the windows still open.

The pager runs within the engine's micro-batches. It remembers the windows that
aren't final yet and the last status of each host, and reads no history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.lateness import GRACE_SECONDS
from fleetpulse.operators.windows import shift_seconds
from fleetpulse.schemas import ENVELOPE
from fleetpulse.settings import setting
from fleetpulse.sources.folders import ensure
from fleetpulse.sources.sinks import publish_batch
from fleetpulse.streaming import engine

WINDOWS = "host STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg DOUBLE, status STRING, severity STRING"
HOSTS = "host STRING, status STRING"
NOTICE = "host STRING, window_start TIMESTAMP, notice STRING, avg DOUBLE, severity STRING"


def changes(windows: DataFrame, hosts: DataFrame) -> DataFrame:
    """The windows in which a host's status differs from its window before, as notices.

    ``hosts`` has the status before the first of ``windows``; a host that it lacks was normal.
    Minutes without a window are passed over.
    """
    before = F.lag("status").over(Window.partitionBy("host").orderBy("window_start"))
    known = windows.join(hosts.withColumnRenamed("status", "_known"), "host", "left")
    known = known.withColumn("_before", F.coalesce(before, "_known", F.lit("NORMAL")))
    notice = F.when(F.col("status") == "BREACH", "BREACH").otherwise("RECOVERED")
    return known.filter("status != _before").select("host", "window_start", "window_end", notice.alias("notice"), "avg", "severity")


def _send(notices: DataFrame, root: str, batch_id: int) -> None:
    spark, path = notices.sparkSession, f"{root}/changes/batch_id={batch_id}"
    notices.write.mode("overwrite").parquet(path)  # publishing reads its rows more than once
    notices = spark.read.schema(notices.schema).parquet(path)
    message = F.to_json(F.struct("host", "window_start", "notice", "avg", "severity"))
    publish_batch(notices.select(F.col("host").alias("key"), message.alias("value"), F.col("window_end").alias("record_ts")),
                  f"{root}/notices", batch_id)


def pager(root: str, partitions: int, grace_seconds=None):
    """What the engine calls after each micro-batch; ``partitions`` is the number of the source's partitions."""
    grace = setting(grace_seconds, GRACE_SECONDS)

    def page(updates: DataFrame, clocks: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession

        def before(name: str, schema: str) -> DataFrame:
            if batch_id == 0:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(f"{root}/{name}/batch_id={batch_id - 1}")

        changed = updates.select("host", "window_start", "window_end", "avg", "status", "severity")
        waiting = before("windows", f"{WINDOWS}, final BOOLEAN").filter("not final").drop("final")
        waiting = waiting.join(changed, ["host", "window_start"], "left_anti").unionByName(changed)
        started, least = clocks.agg(F.count("clock"), F.min("clock")).first()
        closed = shift_seconds(F.col("window_end"), grace) <= F.lit(least).cast("timestamp")
        final = closed if started >= partitions else F.lit(False)
        path = f"{root}/windows/batch_id={batch_id}"
        waiting.withColumn("final", final).write.mode("overwrite").partitionBy("final").parquet(path)
        done = spark.read.schema(f"{WINDOWS}, final BOOLEAN").parquet(path).filter("final").drop("final")

        hosts = before("hosts", HOSTS)
        latest = done.select("host", "status", "window_start").unionByName(hosts, allowMissingColumns=True)
        order = F.struct(F.col("window_start").isNotNull(), "window_start")
        latest.groupBy("host").agg(F.max_by("status", order).alias("status")).write.mode("overwrite").parquet(
            f"{root}/hosts/batch_id={batch_id}")
        _send(changes(done, hosts), root, batch_id)
    return page


def run_available(spark: SparkSession, source, root: str, partitions: int, size_seconds=None, grace_seconds=None,
                  threshold=None, max_files_per_trigger: int | None = None) -> None:
    """Runs engine and pager over everything available now; the next run resumes where this one stopped."""
    engine.start(spark, source, engine.EngineFolders(f"{root}/engine"), size_seconds, grace_seconds, threshold,
                 {"availableNow": True}, max_files_per_trigger, after=pager(root, partitions, grace_seconds)).awaitTermination()


def finish(spark: SparkSession, root: str) -> None:
    """Sends the notices of the windows still open. Call it once the input has ended; a second call sends nothing."""
    ensure(spark, f"{root}/windows")
    windows = spark.read.schema(f"{WINDOWS}, batch_id BIGINT, final BOOLEAN").parquet(f"{root}/windows")
    last = windows.agg(F.max("batch_id")).first()[0]
    if last is not None:
        still_open = windows.filter((F.col("batch_id") == last) & ~F.col("final"))
        _send(changes(still_open, spark.read.schema(HOSTS).parquet(f"{root}/hosts/batch_id={last}")), root, last + 1)


def sent(spark: SparkSession, root: str) -> DataFrame:
    """All notices sent so far."""
    ensure(spark, f"{root}/notices")
    return spark.read.schema(ENVELOPE).parquet(f"{root}/notices").select(F.from_json("value", NOTICE).alias("n")).select("n.*")
