"""Upkeep of the points table: every result equals the stored points, also after a run that fails."""

import datetime as dt

import pytest

from fleetpulse.operators import lineproto, points
from fleetpulse.sources.tables import read_table

DAY = dt.date(2026, 3, 5)


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.fixture()
def writes(spark, odd_dir):
    return read_table(spark, odd_dir, "point_writes_days")


def test_exported_lines_give_the_points_back(spark, scratch, writes):
    stored = points.stored_points(writes)
    lines = lineproto.to_line_protocol(stored).withColumnRenamed("line", "value")
    more = spark.createDataFrame([("not a line",), ("",), ("m,host=a avg=x 1",), ("m,host=a avg=1 1e3",)], "value STRING")
    parsed = lineproto.parse_lines(lines.union(lines).union(more), precision="ms")
    assert parsed.filter("field is null").count() == 4
    columns = [*points.IDENTITY, "avg", "min", "max", "count"]
    assert same(lineproto.points_from_fields(parsed.filter("field is not null")).select(columns), stored.select(columns))
