"""The dashboard's panels as jobs over the stored points, at one moment ``now``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import dashboard
from fleetpulse.operators.points import stored_points
from fleetpulse.plans.store import HISTORY_END
from fleetpulse.session import run_folder
from fleetpulse.sources.sinks import write_table
from fleetpulse.sources.tables import read_table


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_points(read_table(spark, tables_dir, "point_writes"))


def average_trend(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.average_trend(_stored(spark, tables_dir), now)


def current_status(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.current_status(_stored(spark, tables_dir), now)


def breach_count(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.breach_count(_stored(spark, tables_dir), now)


def breach_count_final_only(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.breach_count(_stored(spark, tables_dir), now, final_only=True)


def total_processed(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.total_processed(_stored(spark, tables_dir), now)


def total_processed_final_only(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.total_processed(_stored(spark, tables_dir), now, final_only=True)


def min_max_trend(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.min_max_trend(_stored(spark, tables_dir), now)


def recent_data(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.recent_data(_stored(spark, tables_dir), now)


def current_status_by_host(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.current_status_by_host(_stored(spark, tables_dir), now)


def recent_data_by_host(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    return dashboard.recent_data_by_host(_stored(spark, tables_dir), now)


def dashboard_refresh(spark: SparkSession, tables_dir: str, now: str = HISTORY_END) -> DataFrame:
    """All six panels for one moment, as the dashboard recomputes them on each refresh.

    The points of the longest range are read once and written as a small table that all panels share.
    """
    recent = dashboard.shown_points(_stored(spark, tables_dir), now)
    path = write_table(recent, run_folder(spark, "dashboard"))
    return dashboard.refresh(spark.read.schema(recent.schema).parquet(path), now)
