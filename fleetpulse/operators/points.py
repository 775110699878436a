"""Summary records to time-series points, the stored state, and the series view.

A point has a measurement, ``host`` and ``status`` tags, four fields (avg,
min, max, count) and a time. Points with equal measurement, tags and time
collapse in the store, and the latest write supplies every field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import lenient_long, text_to_double
from fleetpulse.functions.timecols import instant_lit
from fleetpulse.schemas import MEASUREMENT, POINT_FIELDS

IDENTITY = ("measurement", "host", "status", "time")

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_SUMMARY_BINDING = (
    "host VARIANT, metric VARIANT, avg VARIANT, min VARIANT, max VARIANT, "
    "count VARIANT, status VARIANT, _corrupt STRING"
)

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    kind = _kind(v)
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _is_integer(v: Column) -> Column:
    return _kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_container(v: Column) -> Column:
    kind = _kind(v)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def bind_summary(records: DataFrame, text_col: str = "value") -> DataFrame:
    """Parses each summary text once into a struct ``_s`` of VARIANT fields.

    Adds ``readable``: the text starts with a complete, strictly valid JSON
    document. It need not be an object, and a trailing remainder is ignored.
    """
    raw = F.col(text_col)
    return records.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    F.from_json(raw, _SUMMARY_BINDING, _JSON_OPTIONS).alias("_s"),
                    F.try_parse_json(raw).isNotNull().alias("_document"),
                )
            )
        ),
    ).withColumn("readable", F.coalesce(F.col("_document") | (F.col("_s").isNotNull() & F.col("_s._corrupt").isNull()),
                                        F.lit(False))).drop("_document")


def _strict_text(v: Column) -> Column:
    return F.when(~_is_container(v), _as_text(v))


def _strict_double(v: Column) -> Column:
    kind = _kind(v)
    return (
        F.when(_is_number(v), F.try_variant_get(v, "$", "double"))
        .when(kind == "STRING", text_to_double(_as_text(v)))
    )


def _strict_long(v: Column) -> Column:
    kind = _kind(v)
    return (
        F.when(_is_integer(v), F.try_variant_get(v, "$", "bigint"))
        .when(_is_number(v), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when(kind == "STRING", lenient_long(_as_text(v)))
    )


def decode_summaries(records: DataFrame, text_col: str = "value") -> DataFrame:
    """Typed summary fields, with ``decoded`` false (and all fields null) for bad text.

    A numeric string reads as its number and a fractional count truncates;
    a field of the wrong kind spoils the whole record, as in a typed binding.
    """
    bound = bind_summary(records, text_col)
    s = F.col("_s")
    fields = {
        "host": _strict_text(s["host"]),
        "metric": _strict_text(s["metric"]),
        "avg": _strict_double(s["avg"]),
        "min": _strict_double(s["min"]),
        "max": _strict_double(s["max"]),
        "count": _strict_long(s["count"]),
        "status": _strict_text(s["status"]),
    }

    def wrong(name: str) -> Column:
        raw = s[name]
        present = raw.isNotNull() & ~F.is_variant_null(raw)
        return present & fields[name].isNull()

    bad = s.isNull() | s["_corrupt"].isNotNull()
    for name in fields:
        bad = bad | wrong(name)
    decoded = ~bad
    keep = [c for c in records.columns if c != text_col]
    return bound.select(
        *keep,
        decoded.alias("decoded"),
        *[F.when(decoded, col).alias(name) for name, col in fields.items()],
    )


def _tag(v: Column) -> Column:
    # JSON string as is; number or boolean as its text; JSON null as "null"; missing or nested "".
    return (
        F.when(v.isNull(), F.lit(""))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(_is_container(v), F.lit(""))
        .otherwise(_as_text(v))
    )


def _field(v: Column) -> Column:
    # A number as is, a numeric string parsed, true as 1.0, anything else 0.0.
    kind = _kind(v)
    value = (
        F.when(_is_number(v), F.try_variant_get(v, "$", "double"))
        .when(kind == "STRING", text_to_double(_as_text(v)))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "double"))
    )
    return F.coalesce(value, F.lit(0.0))


def _count_field(v: Column) -> Column:
    kind = _kind(v)
    value = (
        F.when(_is_integer(v), F.try_variant_get(v, "$", "bigint"))
        .when(_is_number(v), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when(kind == "STRING", lenient_long(_as_text(v)))
    )
    return F.coalesce(value, F.lit(0).cast("bigint"))


def summary_points(records: DataFrame, text_col: str = "value", time_col: str = "record_ts",
                   measurement: str = MEASUREMENT) -> DataFrame:
    """Every summary record as a point candidate, with ``readable``.

    Readable text becomes a point with lenient defaults: ``{}`` gives empty tags
    and zero fields, and so does a readable value that is not an object. The
    summary's ``metric`` is dropped, as the store keeps no such tag. The time
    is the record time, so a replay writes the same points again.
    """
    bound = bind_summary(records, text_col)
    s = F.col("_s")
    keep = [c for c in records.columns if c != text_col]
    return bound.select(
        *keep,
        "readable",
        F.lit(measurement).alias("measurement"),
        F.col(time_col).alias("time"),
        _tag(s["host"]).alias("host"),
        _tag(s["status"]).alias("status"),
        _field(s["avg"]).alias("avg"),
        _field(s["min"]).alias("min"),
        _field(s["max"]).alias("max"),
        _count_field(s["count"]).alias("count"),
    )


def upsert(points: DataFrame, order: Sequence[str], carry: Sequence[str] = (),
           identity: Sequence[str] = IDENTITY) -> DataFrame:
    """Collapses points of equal identity; the row greatest in ``order`` supplies every field.

    With a single order column each field takes its own ``max_by``: the
    buffers are then fixed-width and the aggregate runs hash-based with a
    map-side combine, where a struct buffer forces a sort-based aggregate.
    """
    kept = [*POINT_FIELDS, *carry]
    if len(order) == 1:
        latest = [F.max_by(F.col(c), F.col(order[0])).alias(c) for c in kept]
        return points.groupBy(*identity).agg(*latest).select(*identity, *kept)
    latest = F.max_by(F.struct(*kept), F.struct(*order))
    return points.groupBy(*identity).agg(latest.alias("_p")).select(
        *identity, *[F.col(f"_p.{c}").alias(c) for c in kept]
    )


def stored_points(point_writes: DataFrame) -> DataFrame:
    """The store's state after every write: one row per identity, the last write's fields."""
    return upsert(point_writes, order=["write_seq"], carry=["window_start", "write_seq"])


def to_series(points: DataFrame, fields: Sequence[str] = POINT_FIELDS,
              keys: Sequence[str] = IDENTITY) -> DataFrame:
    """The long form: one row per point and field, ``value`` as a double."""
    cols = [F.col(f).cast("double").alias(f) for f in fields]
    return points.select(*keys, *cols).unpivot(list(keys), list(fields), "field", "value")


def pivot_fields(series: DataFrame, fields: Sequence[str] = POINT_FIELDS,
                 keys: Sequence[str] = IDENTITY) -> DataFrame:
    """Back to one wide row per point; ``count`` returns to a long; a missing field is null."""
    wide = series.groupBy(*keys).pivot("field", list(fields)).agg(F.max("value"))
    for f in fields:
        if f not in wide.columns:
            wide = wide.withColumn(f, F.lit(None).cast("double"))
    out = [F.col(f).cast("bigint").alias(f) if f == "count" else F.col(f) for f in fields]
    return wide.select(*keys, *out)


def time_range(df: DataFrame, start: Column | str | None, stop: Column | str | None,
               time_col: str = "time") -> DataFrame:
    """Keeps ``start <= time < stop``; either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= _instant(start))
    if stop is not None:
        cond = cond & (F.col(time_col) < _instant(stop))
    return df.filter(cond)


def _instant(t) -> Column:
    if isinstance(t, Column):
        return t
    return instant_lit(t)


def select_series(long: DataFrame, measurement: str | None = MEASUREMENT,
                  fields: Sequence[str] | None = None, **tags: str) -> DataFrame:
    """Equality on measurement and tags; any of ``fields``."""
    cond = F.lit(True)
    if measurement is not None:
        cond = cond & (F.col("measurement") == measurement)
    if fields is not None:
        cond = cond & F.col("field").isin(*fields)
    for tag, value in tags.items():
        cond = cond & (F.col(tag) == value)
    return long.filter(cond)


def final_points(points: DataFrame) -> DataFrame:
    """Keeps, per host and window start, only the latest write; points without a window stay.

    This counts each window once, through its final update.
    """
    windowed = points.filter(F.col("window_start").isNotNull())
    rest = points.filter(F.col("window_start").isNull())
    latest = Window.partitionBy("host", "window_start").orderBy(F.desc("write_seq"))
    last = windowed.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r")
    return last.unionByName(rest)
