"""The engine's changelog: the running statistics of a window after each record.

Records are added in (partition, offset) order, one valid interleaving of the
partitions' arrival orders. A window over a whole (key, window) group would
put a hot host's window in one task, so the running aggregate is a segmented
prefix scan: each group is cut into chunks by (partition, offset bucket);
chunk totals are prefix-summed over a small table and joined back onto the
running aggregate inside each chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import floor_time
from fleetpulse.operators.lateness import BUCKET, shuffled


def window_updates(
    positioned: DataFrame,
    keys: Sequence[str] = ("group_key", "window_start"),
    value_col: str = "value",
    label_col: str = "metric_name",
    tasks: int | None = None,
) -> DataFrame:
    """Adds running ``count``, ``sum``, ``min``, ``max``, ``avg`` and first ``metric``.

    ``positioned`` carries the offset bucket (see the lateness module, also for
    ``tasks``). One shuffle by chunk serves the windows and the join below.
    """
    chunk = [*keys, "partition", BUCKET]
    value = F.col(value_col)
    inside = Window.partitionBy(*chunk).orderBy("offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = shuffled(positioned, tasks, *chunk).select(
        "*",
        F.count(value).over(inside).alias("_n"),
        F.sum(value).over(inside).alias("_s"),
        F.min(value).over(inside).alias("_lo"),
        F.max(value).over(inside).alias("_hi"),
        F.first(label_col).over(inside).alias("_m"),
    )
    totals = positioned.groupBy(*chunk).agg(
        F.count(value).alias("_cn"),
        F.sum(value).alias("_cs"),
        F.min(value).alias("_clo"),
        F.max(value).alias("_chi"),
        F.min_by(F.col(label_col), F.col("offset")).alias("_cm"),
    )
    earlier = Window.partitionBy(*keys).orderBy("partition", BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = totals.select(
        *chunk,
        F.sum("_cn").over(earlier).alias("_pn"),
        F.sum("_cs").over(earlier).alias("_ps"),
        F.min("_clo").over(earlier).alias("_plo"),
        F.max("_chi").over(earlier).alias("_phi"),
        F.first("_cm").over(earlier).alias("_pm"),
    )
    joined = running.join(prefix, chunk, "left")
    count = F.coalesce(F.col("_pn"), F.lit(0)) + F.col("_n")
    total = F.coalesce(F.col("_ps"), F.lit(0.0)) + F.col("_s")
    return joined.select(
        *[c for c in positioned.columns],
        count.alias("count"),
        total.alias("sum"),
        F.least("_plo", "_lo").alias("min"),
        F.greatest("_phi", "_hi").alias("max"),
        F.try_divide(total, count).alias("avg"),
        F.coalesce("_pm", "_m").alias("metric"),
    )


def last_update_per_second(
    updates: DataFrame,
    keys: Sequence[str] = ("group_key", "window_start"),
    clock_col: str = "stream_time",
) -> DataFrame:
    """Keeps, per window and second of stream time, only the update latest in arrival order.

    This is what a one-second commit interval emits. Adds ``emit_second``.
    """
    staged = updates.withColumn("emit_second", floor_time(F.col(clock_col), 1))
    latest = Window.partitionBy(*keys, "emit_second").orderBy(F.desc("partition"), F.desc("offset"))
    return staged.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") == 1).drop("_rank")
