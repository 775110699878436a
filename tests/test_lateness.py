import os

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.operators import changelog, ingest, lateness
from fleetpulse.plans import engine
from tests.helpers import naive, records, sample


def test_documented_example(spark):
    rows = [("a", sample(value=10), 5, 0, 0), ("a", sample(value=50), 69, 0, 1), ("a", sample(value=20), 6, 0, 2),
            ("b", sample(value=50), 70, 0, 3), ("a", sample(value=90), 7, 0, 4)]
    accepted = ingest.accepted_records(records(spark, rows))
    marked = lateness.mark_late(accepted, 60, 10, bucket_size=2).orderBy("offset").collect()
    assert [r["is_late"] for r in marked] == [False, False, False, False, True]
    assert marked[4]["stream_time"] == naive(70)


def _brute_stream_time(pdf):
    out = []
    for _, part in pdf.sort_values(["partition", "offset"]).groupby("partition"):
        part = part.assign(stream_time=part["record_ts"].cummax())
        out.append(part)
    return pd.concat(out)


def test_stream_time_matches_a_sequential_scan_for_any_bucket_size(spark, odd_dir):
    accepted = ingest.accepted_records(spark.read.parquet(os.path.join(odd_dir, "raw_metrics.parquet")))
    expected = _brute_stream_time(accepted.select("partition", "offset", "record_ts").toPandas())
    expected = expected.set_index(["partition", "offset"])["stream_time"]
    for size in (7, 1000, lateness.DEFAULT_BUCKET_SIZE):
        got = lateness.mark_late(accepted, bucket_size=size).select("partition", "offset", "stream_time").toPandas()
        got = got.set_index(["partition", "offset"])["stream_time"]
        assert (got.sort_index() == expected.sort_index()).all(), size


def test_changelog_matches_a_sequential_replay(spark, odd_dir):
    accepted = ingest.accepted_records(spark.read.parquet(os.path.join(odd_dir, "raw_metrics.parquet")))
    ontime = lateness.on_time(lateness.mark_late(accepted, bucket_size=50))
    got = changelog.window_updates(ontime).select("partition", "offset", "count", "sum", "min", "max", "metric")
    got = got.toPandas().set_index(["partition", "offset"]).sort_index()
    pdf = ontime.select("partition", "offset", "group_key", "window_start", "value", "metric_name").toPandas()
    pdf = pdf.sort_values(["partition", "offset"])
    g = pdf.groupby(["group_key", "window_start"], sort=False)
    pdf = pdf.assign(count=g.cumcount() + 1, sum=g["value"].cumsum(), min=g["value"].cummin(),
                     max=g["value"].cummax(), metric=g["metric_name"].transform("first"))
    exp = pdf.set_index(["partition", "offset"]).sort_index()
    assert (got["count"] == exp["count"]).all()
    assert np.allclose(got["sum"], exp["sum"]) and (got["min"] == exp["min"]).all()
    assert (got["max"] == exp["max"]).all() and (got["metric"] == exp["metric"]).all()


def test_last_update_equals_final_window(spark, small_dir):
    updates = engine.window_updates(spark, small_dir)
    last = updates.groupBy("host", "window_start").agg(F.max_by(F.struct("count", "avg", "min", "max"),
                                                                F.struct("partition", "offset")).alias("u"))
    status = engine.window_status(spark, small_dir)
    joined = last.join(status, ["host", "window_start"], "full")
    assert joined.filter(F.col("u").isNull() | F.col("count").isNull()).count() == 0
    assert joined.filter((F.col("u.count") != F.col("count")) | (F.abs(F.col("u.avg") - F.col("avg")) > 1e-9)).count() == 0
    per_second = engine.window_updates_per_second(spark, small_dir)
    last_kept = per_second.groupBy("host", "window_start").agg(F.max("count").alias("n"))
    assert last_kept.join(status, ["host", "window_start"]).filter(F.col("n") != F.col("count")).count() == 0


def test_late_records_never_count(spark, small_dir):
    late = engine.late_records(spark, small_dir).select("partition", "offset")
    updates = engine.window_updates(spark, small_dir).select("partition", "offset")
    assert late.intersect(updates).count() == 0


def test_late_arrival_report_matches_a_sequential_scan(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_metrics.parquet"))
    accepted = ingest.accepted_records(raw).select("partition", "offset", "record_ts").toPandas()
    accepted = _brute_stream_time(accepted)
    window_end = accepted["record_ts"].dt.floor("60s") + pd.Timedelta(seconds=60)
    accepted["late"] = window_end + pd.Timedelta(seconds=10) <= accepted["stream_time"]
    accepted["delay"] = (accepted["stream_time"] - accepted["record_ts"]).dt.total_seconds().where(accepted["late"])
    accepted["hour"] = accepted["record_ts"].dt.floor("h")
    expected = accepted.groupby(["partition", "hour"]).agg(
        accepted=("late", "size"), late=("late", "sum"), max_delay_seconds=("delay", "max")
    ).sort_index()
    got = engine.late_arrival_report(spark, odd_dir).toPandas().set_index(["partition", "hour"]).sort_index()
    assert len(got) == len(expected)
    assert (got["accepted"].to_numpy() == expected["accepted"].to_numpy()).all()
    assert (got["late"].to_numpy() == expected["late"].to_numpy()).all()
    assert np.allclose(got["max_delay_seconds"].to_numpy(dtype=float),
                       expected["max_delay_seconds"].to_numpy(dtype=float), equal_nan=True)
    assert np.allclose(got["late_share"], got["late"] / got["accepted"])


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400), st.sampled_from(["a", "b", "c"])),
             min_size=1, max_size=60),
    st.sampled_from([1, 3, 16, 1 << 18]),
)
def test_lateness_matches_a_sequential_scan_on_random_streams(spark, rows, bucket_size):
    # Made-up records: (partition, seconds, key); offsets follow list order within each partition.
    offsets = {}
    built = []
    for partition, seconds, key in rows:
        offset = offsets.get(partition, 0)
        offsets[partition] = offset + 1
        built.append((key, sample(key, "cpu", 1), seconds, partition, offset))
    accepted = ingest.accepted_records(records(spark, built))
    got = lateness.mark_late(accepted, 60, 10, bucket_size=bucket_size).select(
        "partition", "offset", "stream_time", "is_late").toPandas().set_index(["partition", "offset"]).sort_index()
    pdf = _brute_stream_time(accepted.select("partition", "offset", "record_ts").toPandas())
    closes = pdf["record_ts"].dt.floor("60s") + pd.Timedelta(seconds=70)
    pdf["is_late"] = closes <= pdf["stream_time"]
    expected = pdf.set_index(["partition", "offset"]).sort_index()
    assert (got["stream_time"] == expected["stream_time"]).all()
    assert (got["is_late"] == expected["is_late"]).all()


def _rows_of_tasks(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_tasks_stay_small_however_long_the_input(spark, monkeypatch):
    monkeypatch.setattr(lateness, "ROWS_PER_TASK", 1000)
    ids = spark.range(40_000)
    long = ids.select((F.col("id") % 2).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("record_ts"),
                      F.lit("a").alias("group_key"), F.lit("cpu").alias("metric_name"), F.lit(1.0).alias("value"))
    tasks = lateness.tasks_for(spark, 40_000)
    marked = lateness.mark_late(long, bucket_size=50, tasks=tasks)
    assert max(_rows_of_tasks(marked)) < 3000
    updates = changelog.window_updates(marked, tasks=tasks)
    assert max(_rows_of_tasks(updates)) < 3000
    assert updates.agg(F.count("*"), F.max("count")).first() == (40_000, 60)


def test_short_inputs_leave_the_number_of_tasks_to_spark(spark):
    assert lateness.tasks_for(spark, lateness.ROWS_PER_TASK) is None


def test_engine_replays_shuffle_long_input_in_small_tasks(spark, small_dir, monkeypatch):
    expected = {r["host"]: r["n"] for r in engine.summaries(spark, small_dir).groupBy("host").agg(F.sum("count").alias("n")).collect()}
    monkeypatch.setattr(lateness, "ROWS_PER_TASK", 200)
    seen = []
    mark_late = lateness.mark_late
    monkeypatch.setattr(lateness, "mark_late", lambda *a, **k: seen.append(k["tasks"]) or mark_late(*a, **k))
    for job in (engine.summaries, engine.analyze_metrics_batch):
        got = job(spark, small_dir).groupBy("host").agg(F.sum("count").alias("n")).collect()
        assert {r["host"]: r["n"] for r in got} == expected
    assert min(seen) > 4
