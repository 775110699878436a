"""Time arithmetic on instants, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session time zone; midnight belongs to the date it begins."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


#: Epoch milliseconds of the years 1 to 9999, which a timestamp can show.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds (BIGINT) as a timestamp; null outside the years 1 to 9999."""
    return F.when(ms.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(ms))


def to_utc_millis(wall_clock: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall-clock time, truncated to milliseconds.

    Built from its fields with `make_timestamp(..., 'UTC')` so that the session
    time zone plays no part.
    """
    instant = F.make_timestamp(
        F.year(wall_clock),
        F.month(wall_clock),
        F.dayofmonth(wall_clock),
        F.hour(wall_clock),
        F.minute(wall_clock),
        F.date_part(F.lit("SECOND"), wall_clock),
        F.lit("UTC"),
    )
    return F.timestamp_millis(F.unix_millis(instant))


def utc_instant(value) -> "datetime.datetime":
    """A moment given as ISO text (UTC unless it names an offset) or a datetime, as an aware UTC datetime."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        moment = value
    else:
        moment = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def instant_lit(value) -> Column:
    """A timestamp literal for :func:`utc_instant` of ``value``."""
    return F.lit(utc_instant(value)).cast("timestamp")
