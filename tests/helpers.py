"""Small builders for test input."""

import datetime as dt

from fleetpulse.schemas import ENVELOPE

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def records(spark, rows):
    """Envelope rows from (key, value, seconds, partition, offset) tuples."""
    return spark.createDataFrame([(k, v, at(s), p, o) for k, v, s, p, o in rows], ENVELOPE)


def sample(host="h", name="m", value=1, **extra):
    import json

    doc = {"host": host, "metric_name": name, "value": value, **extra}
    return json.dumps(doc)


def naive(seconds: float) -> dt.datetime:
    """The UTC wall-clock time Spark returns for ``seconds`` after the epoch."""
    return at(seconds).replace(tzinfo=None)
