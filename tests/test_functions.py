import math

from pyspark.sql import functions as F

from fleetpulse.functions import fixed2_text, is_finite, is_present, lenient_long, round2, text_to_double
from fleetpulse.sources.sinks import batch_records


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"x {schema}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_blank_labels(spark):
    cases = {
        "web-1": True, " a ": True, "\u00a0": True, "\u202f": True, "": False, " ": False,
        "\t\n": False, "\u2003": False, "\u3000": False, "\x1c": False, None: False,
    }
    for text, expected in cases.items():
        assert one(spark, is_present, text, "string") is expected, repr(text)


def test_finite(spark):
    for value, expected in [(1.0, True), (-5.0, True), (math.nan, False), (math.inf, False),
                            (-math.inf, False), (None, False)]:
        assert one(spark, is_finite, value, "double") is expected


def test_two_decimals_half_up_from_shortest_form(spark):
    assert one(spark, fixed2_text, 1.005, "double") == "1.01"
    assert one(spark, fixed2_text, -0.001, "double") == "-0.00"
    assert one(spark, fixed2_text, 2.675, "double") == "2.68"
    assert one(spark, fixed2_text, 1234567.0, "double") == "1234567.00"
    assert one(spark, round2, 85.004, "double") == 85.0


def test_lenient_numbers(spark):
    assert one(spark, text_to_double, "42.5", "string") == 42.5
    assert one(spark, text_to_double, '"Infinity"', "string") == math.inf
    assert one(spark, text_to_double, "abc", "string") is None
    assert one(spark, lenient_long, "1772447435460.5", "string") == 1772447435460
    assert one(spark, lenient_long, "-3.9", "string") == -3
    assert one(spark, lenient_long, "abc", "string") is None


def test_micro_batch_records_never_share_offsets(spark):
    keyed = spark.range(0, 3000, numPartitions=300).select(
        F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    first = batch_records(keyed, 1).agg(F.max("offset"), F.countDistinct("offset")).first()
    second = batch_records(keyed, 2).agg(F.min("offset")).first()[0]
    assert first[1] == 3000 and first[0] < second
