import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.operators import dashboard, lineproto, points, series
from fleetpulse.plans import store
from fleetpulse.schemas import POINT_WRITE
from tests.helpers import at, naive, records


def _writes(spark, rows):
    """Point writes from (seconds, host, status, avg, min, max, count); write order as given."""
    data = [(i, "server_metrics", at(t), h, s, a, lo, hi, n, at(t - t % 60))
            for i, (t, h, s, a, lo, hi, n) in enumerate(rows)]
    return spark.createDataFrame(data, POINT_WRITE)


# The per-record updates for host a with values 80, 96, 100, 40, 60 and host b with 10.
UPDATES = [
    (10, "a", "NORMAL", 80.0, 80.0, 80.0, 1),
    (20, "a", "BREACH", 88.0, 80.0, 96.0, 2),
    (30, "a", "BREACH", 92.0, 80.0, 100.0, 3),
    (240, "a", "NORMAL", 40.0, 40.0, 40.0, 1),
    (250, "a", "NORMAL", 50.0, 40.0, 60.0, 2),
    (300, "b", "NORMAL", 10.0, 10.0, 10.0, 1),
]
NOW = "1970-01-01T00:05:00Z"


def _stored(spark):
    return points.stored_points(_writes(spark, UPDATES))


def test_average_trend(spark):
    got = dashboard.average_trend(_stored(spark), NOW, range_seconds=300).toPandas()
    normal = got[got.status == "NORMAL"].sort_values("time")
    assert list(normal.value.fillna(-1)) == [80.0, -1, -1, -1, 45.0]
    breach = got[got.status == "BREACH"].sort_values("time")
    assert list(breach.value.fillna(-1)) == [90.0, -1, -1, -1, -1]
    assert "b" not in set(got.host)


def test_current_status_breach_count_and_totals(spark):
    stored = _stored(spark)
    status = dashboard.current_status(stored, NOW, range_seconds=300).collect()
    assert [(r["status"], r["value"], r["band"]) for r in status if r["status"] == "NORMAL"] == [("NORMAL", 50.0, "green")]
    counts = dashboard.breach_count(stored, NOW).collect()
    assert sorted((r["field"], r["points"]) for r in counts) == [("avg", 2), ("count", 2), ("max", 2), ("min", 2)]
    totals = {r["status"]: r["total"] for r in dashboard.total_processed(stored, NOW).collect()}
    assert totals == {"NORMAL": 4, "BREACH": 5}


def test_min_max_trend_and_recent_data(spark):
    stored = _stored(spark)
    trend = dashboard.min_max_trend(stored, NOW, range_seconds=300).toPandas()
    breach_max = trend[(trend.status == "BREACH") & (trend.field == "max")].sort_values("time")
    assert breach_max.value.iloc[0] == 98.0 and breach_max.value.iloc[1:].isna().all()
    recent = dashboard.recent_data(stored, NOW).toPandas()
    assert sorted(recent[recent.status == "NORMAL"].time, reverse=True) == [naive(250), naive(240), naive(10)]


def test_upsert_keeps_the_latest_write(spark):
    rows = [(10, "a", "NORMAL", 1.0, 1.0, 1.0, 1), (10, "a", "NORMAL", 2.0, 2.0, 2.0, 2),
            (10, "a", "BREACH", 3.0, 3.0, 3.0, 3), (10, "A", "NORMAL", 4.0, 4.0, 4.0, 4)]
    stored = points.stored_points(_writes(spark, rows)).toPandas()
    assert len(stored) == 3
    assert stored[(stored.host == "a") & (stored.status == "NORMAL")]["avg"].item() == 2.0


def test_series_and_pivot_round_trip(spark):
    stored = _stored(spark)
    back = points.pivot_fields(points.to_series(stored))
    cols = ["measurement", "host", "status", "time", "avg", "min", "max", "count"]
    assert back.select(cols).exceptAll(stored.select(cols)).count() == 0
    assert stored.select(cols).exceptAll(back.select(cols)).count() == 0


def test_line_protocol_round_trip(spark):
    rows = [(10, "web 1,a=b", "BREACH", 85.5, 0.1, 1e-7, 3), (20, "", "", 0.0, 0.0, 0.0, 0)]
    stored = points.stored_points(_writes(spark, rows))
    lines = sorted(r["line"] for r in lineproto.to_line_protocol(stored).collect())
    assert lines[0] == "server_metrics avg=0.0,min=0.0,max=0.0,count=0i 20000"
    head, fields, ts = lines[1].rsplit(" ", 2)
    assert head == "server_metrics,host=web\\ 1\\,a\\=b,status=BREACH" and ts == "10000"
    parsed = dict(f.split("=") for f in fields.split(","))
    assert float(parsed["avg"]) == 85.5 and float(parsed["max"]) == 1e-7 and parsed["count"] == "3i"


def test_lenient_point_conversion(spark):
    # Made-up summary texts for the test, several deliberately broken.
    texts = ['{}', '{"host":"h","avg":"1.5","count":3.9,"status":"BREACH"}', '{"host":7,"status":null,"avg":true}',
             '[1]', '{"host":{"x":1},"avg":"x","count":"4"}', '{"avg":85,00}', '{"host":"a"b"}',
             '{"host":"h","host":"g"} rest']
    df = records(spark, [("k", t, 0, 0, i) for i, t in enumerate(texts)])
    got = points.summary_points(df).orderBy("offset").collect()
    assert [r["readable"] for r in got] == [True, True, True, True, True, False, False, True]
    assert (got[0]["host"], got[0]["status"], got[0]["avg"], got[0]["count"]) == ("", "", 0.0, 0)
    assert (got[1]["avg"], got[1]["count"]) == (1.5, 3)
    assert (got[2]["host"], got[2]["status"], got[2]["avg"]) == ("7", "null", 1.0)
    assert (got[4]["host"], got[4]["avg"], got[4]["count"]) == ("", 0.0, 4)
    assert got[7]["host"] == "g"
    decoded = points.decode_summaries(df).orderBy("offset").collect()
    # avg given as true is a field of the wrong kind for a typed decode.
    assert [r["decoded"] for r in decoded] == [True, True, False, False, False, False, False, True]


def test_gap_fill_has_every_bucket(spark):
    stored = _stored(spark)
    long = points.to_series(stored).filter(F.col("field") == "avg")
    filled = series.downsample(long, 60, "1970-01-01T00:00:00Z", "1970-01-01T00:10:00Z", create_empty=True)
    per_series = filled.groupBy("host", "status").count().collect()
    assert {r["count"] for r in per_series} == {10}
