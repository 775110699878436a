"""From keyed JSON text to accepted metric records, and the quarantine of the rest.

Binding follows a lenient object mapper: unknown fields are ignored, a repeated
field keeps its last value and text after the closing brace is ignored. Labels
take a JSON string or a number's text, the value a number or a numeric string,
the timestamp an integer or a fraction truncated toward zero. Anything else
marks the whole record malformed; bad text never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import is_valid_sample, lenient_long, text_to_double

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Labels are bound as VARIANT so that an object or array can be told from a
# string that happens to look like one.
_SAMPLE_BINDING = (
    "host VARIANT, metric_name VARIANT, value STRING, timestamp STRING, _corrupt STRING"
)

_JSON_NULL_TEXT = r"^[ \t\r\n]*null[ \t\r\n]*$"

METRIC_COLUMNS = ("host", "metric_name", "value", "timestamp")
ENVELOPE_COLUMNS = ("partition", "offset", "key", "record_ts")

REASON_MALFORMED = "malformed"
REASON_INVALID = "invalid"
REASON_NULL_KEY = "null_key"


def _is_container(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _number_text(raw: Column, field: str, v: Column) -> Column:
    """The text of a label given as a number, as it stands in the record (7.10, not 7.1); null for other labels.

    Binding keeps only the number's value, which picks the right place if the text has several.
    """
    kind = F.schema_of_variant(v)
    number = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT", "BIGINT")
    places = F.regexp_extract_all(raw, F.lit(rf'"{field}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    value = F.try_variant_get(v, "$", "double")
    return F.when(number, F.try_element_at(F.filter(places, lambda t: t.try_cast("double") == value), F.lit(-1)))


def _label_text(v: Column, number: Column) -> Column:
    return F.coalesce(number, F.try_variant_get(v, "$", "string"))


def _blank_to_null(text: Column) -> Column:
    # An empty or blank string for a number binds to null, as does the string "null".
    return F.when(F.trim(text).isin("", "null"), F.lit(None)).otherwise(text)


def parse_metrics(records: DataFrame, text_col: str = "value") -> DataFrame:
    """Bind each record's JSON text to the metric fields, keeping every other column.

    Adds ``parsed`` (false for malformed text) and ``host``, ``metric_name``,
    ``value`` (double) and ``timestamp`` (epoch ms), all null when not parsed.
    The JSON text is parsed once; a generator keeps the optimizer from copying
    the parse into every filter above it.
    """
    raw = F.col(text_col)
    bound = F.from_json(raw, _SAMPLE_BINDING, _JSON_OPTIONS)
    others = [c for c in records.columns if c not in METRIC_COLUMNS]
    staged = records.select(
        *others, F.inline(F.array(F.struct(bound.alias("_j"), raw.alias("_raw"))))
    )
    # Each step below is its own projection, so that every rule is computed
    # once per record rather than inlined into each field that uses it.
    j = F.col("_j")
    step1 = staged.select(
        *others,
        (F.col("_raw").isNull() | j.isNull() | j["_corrupt"].isNotNull()).alias("_unbound"),
        F.coalesce(F.col("_raw").rlike(_JSON_NULL_TEXT), F.lit(False)).alias("_json_null"),
        j["host"].alias("_host_v"),
        j["metric_name"].alias("_name_v"),
        _number_text(F.col("_raw"), "host", j["host"]).alias("_host_number"),
        _number_text(F.col("_raw"), "metric_name", j["metric_name"]).alias("_name_number"),
        _blank_to_null(j["value"]).alias("_value_text"),
        _blank_to_null(j["timestamp"]).alias("_ts_text"),
    )
    step2 = step1.select(
        *others, "_unbound", "_json_null", "_host_v", "_name_v", "_host_number", "_name_number", "_value_text", "_ts_text",
        text_to_double(F.col("_value_text")).alias("_value"),
        lenient_long(F.col("_ts_text")).alias("_timestamp"),
        F.coalesce(_is_container(F.col("_host_v")) | _is_container(F.col("_name_v")), F.lit(False)).alias("_nested"),
    )
    malformed = (
        F.col("_unbound")
        | F.col("_nested")
        | (F.col("_value_text").isNotNull() & F.col("_value").isNull())
        | (F.col("_ts_text").isNotNull() & F.col("_timestamp").isNull())
    )
    step3 = step2.select(
        *others, "_host_v", "_name_v", "_host_number", "_name_number", "_value", "_timestamp",
        (F.col("_json_null") | ~malformed).alias("_parsed"),
        (~F.col("_json_null") & ~malformed).alias("_keep"),
    )
    keep = F.col("_keep")
    derived = step3.select(
        *others,
        "_parsed",
        F.when(keep, _label_text(F.col("_host_v"), F.col("_host_number"))).alias("_host"),
        F.when(keep, _label_text(F.col("_name_v"), F.col("_name_number"))).alias("_metric_name"),
        F.when(keep, F.col("_value")).alias("_value"),
        F.when(keep, F.col("_timestamp")).alias("_timestamp"),
    )
    # A second generator over plain columns fixes the bound fields, so that
    # filters on them are not rewritten into copies of the binding rules.
    fields = F.struct(*[F.col(f"_{c}").alias(c) for c in ("parsed", *METRIC_COLUMNS)])
    return derived.select(*others, F.inline(F.array(fields)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Rows repeating a position are verbatim copies of one record, so a distinct
    over all columns is exact; it plans as a hash aggregate with map-side
    combining, where a dedupe on two columns would carry string buffers and
    fall back to a sort aggregate.
    """
    return records.distinct()


def with_reason(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: the first of malformed, invalid, null_key that applies, else null."""
    valid = is_valid_sample(F.col("host"), F.col("metric_name"), F.col("value"))
    reason = (
        F.when(~F.col("parsed"), F.lit(REASON_MALFORMED))
        .when(~valid, F.lit(REASON_INVALID))
        .when(F.col("key").isNull(), F.lit(REASON_NULL_KEY))
    )
    return parsed.withColumn("reason", reason)


def valid_metrics(parsed: DataFrame) -> DataFrame:
    """Parsed records with present labels and a finite value. Null keys are kept here."""
    return parsed.filter(
        F.col("parsed") & is_valid_sample(F.col("host"), F.col("metric_name"), F.col("value"))
    )


def keyed(metrics: DataFrame, key_col: str = "key") -> DataFrame:
    """Takes the record key, exactly as stored, as the group identity; null keys are dropped."""
    return metrics.filter(F.col(key_col).isNotNull()).withColumn("group_key", F.col(key_col))


def accepted_records(records: DataFrame) -> DataFrame:
    """Distinct records that parse, validate and carry a key: the engine's input.

    Parsing and filtering run before the dedupe, so only accepted, typed rows
    are shuffled.
    """
    return distinct_records(keyed(valid_metrics(parse_metrics(records))).drop("parsed"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Every distinct record that is not accepted, with the reason it was set aside."""
    staged = records.withColumn("_text", F.col("value"))
    classified = with_reason(parse_metrics(staged, "_text"))
    return distinct_records(
        classified.filter(F.col("reason").isNotNull()).select(
            "partition", "offset", "key", F.col("_text").alias("value"), "record_ts", "reason"
        )
    )


def metric_label(host: Column, name: Column, value: Column) -> Column:
    """The readable form ``[host] name: value`` with two decimals."""
    return F.concat(F.lit("["), host, F.lit("] "), name, F.lit(": "), F.format_string("%.2f", value))
