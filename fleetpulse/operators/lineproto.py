"""Export of stored points in the time-series store's text line format.

``measurement[,host=H][,status=S] avg=A,min=N,max=X,count=Ci <epoch ms>``.
Commas and spaces are escaped in the measurement; commas, equals signs and
spaces in tag values; an empty tag is left out. Floats use the shortest
decimal form that reads back to the same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regex replacement: a backslash, then the matched character.
_ESCAPED = r"\\$1"


def _escape(col: Column, chars: str) -> Column:
    return F.regexp_replace(col, f"([{chars}])", _ESCAPED)


def _tag(name: str, col: Column) -> Column:
    return F.when(col.isNotNull() & (col != ""), F.concat(F.lit(f",{name}="), _escape(col, ",= ")))


def line(df: DataFrame) -> Column:
    """The line for each point row of ``df``."""
    fields = F.concat_ws(
        ",",
        F.concat(F.lit("avg="), F.col("avg").cast("string")),
        F.concat(F.lit("min="), F.col("min").cast("string")),
        F.concat(F.lit("max="), F.col("max").cast("string")),
        F.concat(F.lit("count="), F.col("count").cast("string"), F.lit("i")),
    )
    head = F.concat_ws(
        "",
        _escape(F.col("measurement"), ", "),
        _tag("host", F.col("host")),
        _tag("status", F.col("status")),
    )
    return F.concat_ws(" ", head, fields, F.unix_millis(F.col("time")).cast("string"))


def to_line_protocol(points: DataFrame) -> DataFrame:
    """One ``line`` per point."""
    return points.select(line(points).alias("line"))


#: Ticks of each time unit in a microsecond.
_TICKS = {"ns": "1000", "us": "1", "ms": "0.001", "s": "0.000001"}

# A name or tag value: escaped characters stand for themselves.
_NAME = r"[^\\, =]*(?:\\.[^\\, =]*)*"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_LINE = (rf"^([^\\, ]+(?:\\.[^\\, ]*)*|(?:\\.[^\\, ]*)+)((?:,{_NAME}={_NAME})*) "
         rf"((?:[a-z]+={_NUMBER}i?)(?:,[a-z]+={_NUMBER}i?)*) (-?[0-9]{{1,19}})$")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([,= ])", "$1")


def parse_lines(lines: DataFrame, precision: str = "ns", text_col: str = "value") -> DataFrame:
    """One row per field of each line: ``measurement``, ``host``, ``status``, ``time``, ``field`` and its ``number`` as text.

    ``precision`` is the unit of the times. A missing tag is the empty string;
    other tags are ignored. A line that can't be read has one row with null fields.
    """
    line = F.col(text_col)
    parts = lines.select(line.alias("line"), *[F.regexp_extract(line, _LINE, k).alias(name) for k, name in enumerate(
        ("_whole", "_measurement", "_tags", "_fields", "_time"))])
    # A decimal keeps all 19 digits of a time in nanoseconds.
    ticks = F.col("_time").try_cast("decimal(20, 0)")
    micros = F.floor(ticks / F.lit(_TICKS[precision]).cast("decimal(10, 6)")).cast("bigint")
    readable = F.col("_whole") != ""

    def tag(name: str) -> Column:
        return F.when(readable, _plain(F.regexp_extract("_tags", rf"(?<!\\),{name}=({_NAME})", 1)))

    field = F.explode_outer(F.when(readable, F.split("_fields", ",")))
    return parts.select("line", F.when(readable, _plain(F.col("_measurement"))).alias("measurement"), tag("host").alias("host"),
                        tag("status").alias("status"), F.when(readable, F.timestamp_micros(micros)).alias("time"),
                        field.alias("_field")).select(
        "line", "measurement", "host", "status", "time", F.split_part("_field", F.lit("="), F.lit(1)).alias("field"),
        F.rtrim(F.split_part("_field", F.lit("="), F.lit(2)), F.lit("i")).alias("number"))


def points_from_fields(fields: DataFrame) -> DataFrame:
    """One row per point from the rows of :func:`parse_lines`; repeated lines change nothing."""
    def value(name: str, kind: str) -> Column:
        return F.max(F.when(F.col("field") == name, F.col("number").try_cast(kind))).alias(name)

    return fields.groupBy("measurement", "host", "status", "time").agg(
        value("avg", "double"), value("min", "double"), value("max", "double"), value("count", "bigint"))
