"""Record layouts shared by the readers, operators and writers."""

from pyspark.sql import types as T

#: A keyed record as a message broker delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

#: A typed metric sample.
METRIC = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

#: A stored time-series point, as written by the points sink.
POINT_WRITE = T.StructType([
    T.StructField("write_seq", T.LongType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
])

#: A host's hour, made from the final point of each window that starts in it.
HOURLY_HISTORY = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("windows", T.LongType()),
    T.StructField("breached", T.LongType()),
    T.StructField("samples", T.LongType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("unplaced", T.LongType()),
])

#: The four numeric fields of a point, in their stored order.
POINT_FIELDS = ("avg", "min", "max", "count")

#: Measurement that the engine's summaries are stored under.
MEASUREMENT = "server_metrics"
