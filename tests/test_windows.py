import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.operators import alerts, ingest, windows
from tests.helpers import naive, records, sample


def _metrics(spark, values, host="host-1", name="cpu"):
    rows = [(host, name, float(v) if v is not None else None, 0) for v in values]
    return spark.createDataFrame(rows, "host string, metric_name string, value double, timestamp bigint")


def test_accumulator(spark):
    stats = windows.overall_stats(_metrics(spark, [10, 20, 30])).first()
    assert stats["count"] == 3 and abs(stats["sum"] - 60) < 1e-3 and abs(stats["avg"] - 20) < 1e-3
    assert stats["min"] == 10 and stats["max"] == 30


def test_empty_accumulator_gives_zeros_and_normal(spark):
    stats = windows.overall_stats(_metrics(spark, [])).first()
    assert (stats["count"], stats["avg"], stats["min"], stats["max"]) == (0, 0.0, 0.0, 0.0)
    row = spark.createDataFrame([(stats["avg"],)], "avg double").select(alerts.status(F.col("avg"))).first()[0]
    assert row == "NORMAL"


def test_breach_detection(spark):
    stats = windows.overall_stats(_metrics(spark, [91])).select(
        alerts.status(F.col("avg")).alias("s"), alerts.severity(F.col("avg")).alias("v")
    ).first()
    assert (stats["s"], stats["v"]) == ("BREACH", "CRITICAL")


def test_thresholds_are_strict_and_bands_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in [75.0, 80.0, 85.0, 85.004, 90.0, 90.01]], "avg double")
    got = df.select("avg", alerts.status(F.col("avg")).alias("s"), alerts.severity(F.col("avg")).alias("v"),
                    alerts.band(F.col("avg")).alias("b")).collect()
    assert [(r["s"], r["v"], r["b"]) for r in got] == [
        ("NORMAL", "OK", "yellow"), ("NORMAL", "WARNING", "yellow"), ("NORMAL", "WARNING", "red"),
        ("BREACH", "WARNING", "red"), ("BREACH", "WARNING", "red"), ("BREACH", "CRITICAL", "red"),
    ]


def test_windows_blend_metrics_and_use_the_key(spark):
    rows = [("k", sample("h", "cpu", 10), 1, 0, 0), ("k", sample("h", "mem", 90), 2, 0, 1),
            ("k", sample("h", "cpu", -5), 59.999, 0, 2), ("k", sample("h", "cpu", 1), 60.0, 0, 3)]
    accepted = ingest.accepted_records(records(spark, rows))
    stats = windows.window_stats(accepted).orderBy("window_start").collect()
    assert [(r["group_key"], r["window_start"], r["count"]) for r in stats] == [("k", naive(0), 3), ("k", naive(60), 1)]
    assert stats[0]["min"] == -5 and stats[0]["max"] == 90
    labels = windows.first_labels(accepted).orderBy("window_start").collect()
    assert labels[0]["metric"] == "cpu" and labels[0]["first_offset"] == 0


def test_floor_max_for_all_negative_windows(spark):
    rows = [("k", sample("h", "m", -5), 1, 0, 0), ("k", sample("h", "m", -2), 2, 0, 1)]
    accepted = ingest.accepted_records(records(spark, rows))
    true_max = windows.window_stats(accepted).first()
    floored = windows.window_stats(accepted, floor_max=True).first()
    assert (true_max["min"], true_max["max"], floored["max"]) == (-5, -2, 0.0)


def test_null_values_are_skipped(spark):
    stats = windows.overall_stats(_metrics(spark, [10, None])).first()
    assert stats["count"] == 1 and stats["avg"] == 10
