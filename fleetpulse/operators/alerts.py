"""Breach status, severity, display bands and the engine's wire messages.

Status and severity compare the unrounded average strictly; the dashboard's
colour bands are a separate, inclusive scale. Classify first, then round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fixed2_text, round2, round2_decimal

THRESHOLD = 85.0
WARNING_ABOVE = 75.0
CRITICAL_ABOVE = 90.0
BAND_YELLOW_FROM = 75.0
BAND_RED_FROM = 85.0
ALERT_TYPE = "THRESHOLD_BREACH"
STATUS_BREACH = "BREACH"
STATUS_NORMAL = "NORMAL"


def status(avg: Column, threshold: float = THRESHOLD) -> Column:
    """``BREACH`` when the average is strictly above the threshold, else ``NORMAL``."""
    return F.when(avg > F.lit(float(threshold)), F.lit(STATUS_BREACH)).otherwise(F.lit(STATUS_NORMAL))


def severity(avg: Column, warning: float = WARNING_ABOVE, critical: float = CRITICAL_ABOVE) -> Column:
    """``CRITICAL`` above 90, ``WARNING`` above 75, else ``OK``; ignores the threshold."""
    return (
        F.when(avg > F.lit(float(critical)), F.lit("CRITICAL"))
        .when(avg > F.lit(float(warning)), F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )


def band(value: Column, yellow_from: float = BAND_YELLOW_FROM, red_from: float = BAND_RED_FROM) -> Column:
    """Dashboard colour: red from 85, yellow from 75, else green; bounds inclusive."""
    return (
        F.when(value >= F.lit(float(red_from)), F.lit("red"))
        .when(value >= F.lit(float(yellow_from)), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def with_status(stats: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return stats.withColumn("status", status(F.col("avg"), threshold))


def with_severity(stats: DataFrame, warning: float = WARNING_ABOVE, critical: float = CRITICAL_ABOVE) -> DataFrame:
    return stats.withColumn("severity", severity(F.col("avg"), warning, critical))


def breaches(stats: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Windows (or updates) whose unrounded average is above the threshold."""
    return stats.filter(F.col("avg") > F.lit(float(threshold)))


def summary_columns(threshold: float = THRESHOLD) -> list[Column]:
    """The published summary: two-decimal avg, min and max, count and status."""
    return [
        round2(F.col("avg")).alias("avg"),
        round2(F.col("min")).alias("min"),
        round2(F.col("max")).alias("max"),
        F.col("count"),
        status(F.col("avg"), threshold).alias("status"),
    ]


def alert_columns(threshold: float = THRESHOLD) -> list[Column]:
    """The published alert: type, two-decimal avg, the threshold and a severity."""
    return [
        F.lit(ALERT_TYPE).alias("type"),
        round2(F.col("avg")).alias("avg"),
        F.lit(float(threshold)).alias("threshold"),
        severity(F.col("avg")).alias("severity"),
    ]


_QUOTED_NUMBER = r'"(avg|min|max|threshold)":"(-?[0-9]+\.[0-9]{2})"'


def _message(fields: dict[str, Column], numbers: tuple[str, ...]) -> Column:
    """The fields as JSON, with ``numbers`` shown with exactly two decimals.

    DECIMAL(38,2) renders as 20.00 and never as -0.00. Numbers beyond its range
    are written out as text, whose quotes are then taken away; quotes inside a
    label are escaped, so no label can look like such a field.
    """
    plain = F.to_json(F.struct(*[(round2_decimal(c) if n in numbers else c).alias(n) for n, c in fields.items()]))
    wide = F.to_json(F.struct(*[(fixed2_text(c) if n in numbers else c).alias(n) for n, c in fields.items()]))
    beyond = [fields[n].isNotNull() & round2_decimal(fields[n]).isNull() for n in numbers]
    outside = beyond[0]
    for more in beyond[1:]:
        outside = outside | more
    return F.when(outside, F.regexp_replace(wide, _QUOTED_NUMBER, r'"$1":$2')).otherwise(plain)


def summary_message(host: Column, metric: Column, avg: Column, lo: Column, hi: Column,
                    count: Column, threshold: float = THRESHOLD) -> Column:
    """``{"host","metric","avg","min","max","count","status"}`` with two-decimal numbers."""
    return _message({"host": host, "metric": metric, "avg": avg, "min": lo, "max": hi, "count": count,
                     "status": status(avg, threshold)}, ("avg", "min", "max"))


def alert_message(host: Column, metric: Column, avg: Column, threshold: float = THRESHOLD) -> Column:
    """``{"type","host","metric","avg","threshold","severity"}`` with two-decimal numbers."""
    return _message({"type": F.lit(ALERT_TYPE), "host": host, "metric": metric, "avg": avg,
                     "threshold": F.lit(float(threshold)), "severity": severity(avg)}, ("avg", "threshold"))


def alarm_text(host: Column, avg: Column) -> Column:
    """The line people read when a window breaches; its average is written as in the alert message."""
    shown = F.coalesce(round2_decimal(avg).cast("string"), fixed2_text(avg))
    return F.concat(F.lit("ALARM: Host "), host, F.lit(" breached threshold. Avg CPU: "), shown, F.lit("%"))
