"""The archive of raw samples; all records here are made up."""

from pyspark.sql import functions as F

from fleetpulse.operators import ingest
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming import archive
from helpers import records, sample


def test_retries_are_kept_once_whatever_the_cut(spark, scratch):
    one, two = sample(value=1), sample(value=1, timestamp=5)
    parts = [[("h", one, 5, 0, 0), ("h", one, 5, 0, 1), ("h", one, 6, 0, 2), ("h", "broken", 5, 0, 3)],
             [("h", one, 5, 0, 4), ("h", two, 5, 0, 5), ("h", one, 5, 1, 0), ("g", one, 5, 0, 6), ("h", one, 5, 0, 0)],
             [("h", one, 86405, 0, 7), ("h", one, 86400, 0, 8), ("h", "broken", 5, 0, 3)]]
    for part in parts:
        records(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = archive.archive_raw_stream(spark, f"{scratch}/in", f"{scratch}/out")
    rows = found.orderBy("partition", "offset").select("partition", "offset", F.dayofyear("date")).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 1), (0, 2, 1), (0, 5, 1), (0, 6, 1), (0, 7, 2), (0, 8, 2), (1, 0, 1)]
    assert archive.rejected(spark, f"{scratch}/out").count() == 1


def test_archive_equals_a_replay(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "raw_metrics_days")
    for k in range(2):
        raw.filter((F.col("offset") < 400) == (k == 0)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    found = archive.archive_raw_stream(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
    accepted = ingest.accepted_records(raw).select("partition", "offset")
    first = {}
    for r in raw.join(accepted, ["partition", "offset"]).collect():
        place = (r.partition, r.key, r.value, r.record_ts)
        first[place] = min(first.get(place, r.offset), r.offset)
    assert {(r.partition, r.offset) for r in found.collect()} == {(k[0], v) for k, v in first.items()} and found.count() == len(first)
    again = archive.archive_raw_stream(spark, f"{scratch}/in", f"{scratch}/out")
    assert again.count() == len(first)
