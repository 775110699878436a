"""Values at the edge of what the types hold; all input here is made up."""

import json

from pyspark.sql import functions as F

from fleetpulse.functions.timecols import from_epoch_millis
from fleetpulse.operators import alerts, ingest, points
from helpers import records, sample


def test_suffixed_numbers_are_malformed(spark):
    rows = [("h", sample(value=v), 1, 0, n) for n, v in enumerate(["85F", "12d", "0x1p3", "42.5", "1e2"])]
    parsed = ingest.parse_metrics(records(spark, rows)).orderBy("offset").collect()
    assert [r.parsed for r in parsed] == [False, False, False, True, True]
    assert [r.value for r in parsed[3:]] == [42.5, 100.0]


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(0,), (1_772_433_005_123_000_000,), (-(2 ** 62),)], "ms BIGINT")
    assert [r[0] is None for r in rows.select(from_epoch_millis(F.col("ms"))).collect()] == [False, True, True]


def test_messages_keep_very_large_numbers(spark):
    row = spark.createDataFrame([('h","avg":"1.00"', 1e40, -2.5)], "host STRING, big DOUBLE, small DOUBLE")
    text = row.select(alerts.summary_message(F.col("host"), F.lit("m"), F.col("big"), F.col("small"), F.col("big"),
                                             F.lit(1))).first()[0]
    assert '"min":-2.50' in text
    assert json.loads(text) == {"host": 'h","avg":"1.00"', "metric": "m", "avg": 1e40, "min": -2.5, "max": 1e40,
                                "count": 1, "status": "BREACH"}


def test_only_strict_json_is_readable(spark):
    texts = ["{'host':'a'}", '{"host":"a\tb"}', '{"host":"a"', "", "null", '"text"', "{}", '{"host":"a"} more']
    rows = records(spark, [("k", t, 1, 0, n) for n, t in enumerate(texts)])
    found = points.summary_points(rows).orderBy("offset").collect()
    assert [r.readable for r in found] == [False] * 4 + [True] * 4
