"""The dashboard's panels as batch queries over stored points.

Each panel takes the stored points (see :func:`fleetpulse.operators.points.stored_points`)
and the moment ``now``; ranges are ``[now - range, now)``. All panels read the
server-metrics measurement, and none regroups unless it says so, so results
are per (host, status) series: a host appears once for each status it had.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import instant_lit, utc_instant
from fleetpulse.operators import series
from fleetpulse.operators.alerts import band
from fleetpulse.operators.points import final_points, time_range, to_series
from fleetpulse.schemas import MEASUREMENT, POINT_FIELDS

TAGS = ("host", "status")


def _server_points(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("measurement") == MEASUREMENT)


def _window(now, seconds: int):
    stop = utc_instant(now)
    return stop - _dt.timedelta(seconds=seconds), stop


def _in_range(stored: DataFrame, now, seconds: int) -> DataFrame:
    start, stop = _window(now, seconds)
    return time_range(_server_points(stored), instant_lit(start), instant_lit(stop))


def average_trend(stored: DataFrame, now, range_seconds: int = 900, every_seconds: int = 60) -> DataFrame:
    """Per-minute mean of ``avg`` for each series, empty minutes as nulls."""
    start, stop = _window(now, range_seconds)
    long = _server_points(stored).select(*TAGS, "time", F.col("avg").alias("value"))
    return series.downsample(long, every_seconds, start, stop, keys=TAGS, create_empty=True)


def current_status(stored: DataFrame, now, range_seconds: int = 60) -> DataFrame:
    """The latest ``avg`` of each series in the past minute, with its colour band."""
    ranged = _in_range(stored, now, range_seconds).select(*TAGS, "time", F.col("avg").alias("value"))
    latest = series.last_per_series(ranged, keys=TAGS)
    return latest.select(*TAGS, "time", "value", band(F.col("value")).alias("band"))


def breach_count(stored: DataFrame, now, range_seconds: int = 300, final_only: bool = False) -> DataFrame:
    """Breaching points per series in the last five minutes, once for each of the four fields.

    It counts running updates; ``final_only`` counts each window once, through
    its final point.
    """
    points = final_points(_server_points(stored)) if final_only else stored
    ranged = _in_range(points, now, range_seconds).filter(F.col("status") == "BREACH")
    long = to_series(ranged, keys=(*TAGS, "time"))
    return series.count_per_series(long, keys=(*TAGS, "field"))


def total_processed(stored: DataFrame, now, range_seconds: int = 300, final_only: bool = False) -> DataFrame:
    """Sum of the running ``count`` per series over the last five minutes.

    ``final_only`` counts each window once, through its final point, which is
    the number of samples processed.
    """
    points = final_points(_server_points(stored)) if final_only else stored
    ranged = _in_range(points, now, range_seconds)
    return ranged.groupBy(*TAGS).agg(F.sum("count").alias("total"))


def min_max_trend(stored: DataFrame, now, range_seconds: int = 900, every_seconds: int = 60) -> DataFrame:
    """Per-minute mean of ``min`` and of ``max`` for each series (means, not extremes)."""
    start, stop = _window(now, range_seconds)
    long = to_series(_server_points(stored), fields=("min", "max"), keys=(*TAGS, "time"))
    return series.downsample(long, every_seconds, start, stop, keys=(*TAGS, "field"), create_empty=True)


def recent_data(stored: DataFrame, now, range_seconds: int = 300, n: int = 20) -> DataFrame:
    """The newest ``n`` wide points of each series in the last five minutes."""
    ranged = _in_range(stored, now, range_seconds)
    newest = series.latest_n(ranged, TAGS, n)
    return newest.select(*TAGS, "time", *POINT_FIELDS)


def current_status_by_host(stored: DataFrame, now, range_seconds: int = 60) -> DataFrame:
    """Each host's latest ``avg`` in the past minute, whatever its status tag."""
    ranged = _in_range(stored, now, range_seconds)
    latest = F.max_by(F.struct("status", "time", "avg"), F.struct("time", "write_seq"))
    picked = ranged.groupBy("host").agg(latest.alias("_p"))
    return picked.select(
        "host",
        F.col("_p.status").alias("status"),
        F.col("_p.time").alias("time"),
        F.col("_p.avg").alias("value"),
        band(F.col("_p.avg")).alias("band"),
    )


def recent_data_by_host(stored: DataFrame, now, range_seconds: int = 300, n: int = 20) -> DataFrame:
    """Each host's newest ``n`` points in the last five minutes across both statuses."""
    ranged = _in_range(stored, now, range_seconds)
    newest = series.latest_n(ranged, ("host",), n, order=("time", "write_seq"))
    return newest.select("host", F.col("rank").cast("int").alias("rank"), "status", "time", *POINT_FIELDS)


def shown_points(stored: DataFrame, now, range_seconds: int = 900) -> DataFrame:
    """The stored points that any panel shows at ``now``."""
    return _in_range(stored, now, range_seconds)


def refresh(stored: DataFrame, now) -> DataFrame:
    """All six panels for one moment, stacked in one long frame.

    Columns: panel, host, status, field, time, value, band. Wide rows of the
    recent-data panel appear once per field.
    """
    def shape(df: DataFrame, panel: str, **fixed) -> DataFrame:
        cols = {
            "host": F.col("host"),
            "status": F.col("status"),
            "field": F.col("field") if "field" in df.columns else F.lit(fixed.get("field")),
            "time": F.col("time") if "time" in df.columns else F.lit(None).cast("timestamp"),
            "value": F.col(fixed.get("value", "value")).cast("double"),
            "band": F.col("band") if "band" in df.columns else F.lit(None).cast("string"),
        }
        return df.select(F.lit(panel).alias("panel"), *[c.cast(_TYPES[k]).alias(k) for k, c in cols.items()])

    recent = to_series(recent_data(stored, now), keys=(*TAGS, "time"))
    panels = [
        shape(average_trend(stored, now), "average_trend", field="avg"),
        shape(current_status(stored, now), "current_status", field="avg"),
        shape(breach_count(stored, now), "breach_count", value="points"),
        shape(total_processed(stored, now), "total_processed", field="count", value="total"),
        shape(min_max_trend(stored, now), "min_max_trend"),
        shape(recent, "recent_data"),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


_TYPES = {"host": "string", "status": "string", "field": "string", "time": "timestamp",
          "value": "double", "band": "string"}
