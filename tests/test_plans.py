import contextlib
import io

from fleetpulse.plans import dashboard, engine


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dashboard_time_range_and_measurement_reach_the_scan(spark, small_dir):
    plan = _plan(dashboard.current_status(spark, small_dir))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(measurement,server_metrics)" in pushed
    assert "GreaterThanOrEqual(time," in pushed and "LessThan(time," in pushed
    read = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "min:" not in read and "max:" not in read


def test_window_statistics_do_not_depend_on_partitioning(spark, small_dir):
    key = ["host", "window_start"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = engine.window_stats(spark, small_dir).orderBy(key).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = engine.window_stats(spark, small_dir).orderBy(key).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(seven)
    for a, b in zip(one, seven):
        assert (a["host"], a["window_start"], a["count"], a["min"], a["max"]) == (
            b["host"], b["window_start"], b["count"], b["min"], b["max"])
        assert abs(a["sum"] - b["sum"]) <= 1e-9 * max(1.0, abs(a["sum"]))
