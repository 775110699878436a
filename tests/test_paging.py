import os

from fleetpulse.streaming import paging
from tests.helpers import records, sample


def test_notices_wait_for_all_partitions_and_are_sent_once(spark, scratch):
    # Made-up samples. Host "a" lies in both source partitions; the second one lags and turns its first window normal.
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def land(*rows):
        records(spark, [(host, sample(host, "cpu", value), second, partition, offset)
                        for host, value, second, partition, offset in rows]).write.mode("append").parquet(source)
        paging.run_available(spark, source, root, partitions=2)
        return sorted((r.host, r.window_start.minute, r.notice, r.avg) for r in paging.sent(spark, root).collect())

    assert land(("a", 90, 5, 0, 0), ("b", 99, 6, 0, 1), ("a", 95, 65, 0, 2), ("b", 97, 185, 0, 3)) == []
    found = land(("a", 10, 7, 1, 0), ("c", 1, 140, 1, 1))
    assert found == [("a", 1, "BREACH", 95.0), ("b", 0, "BREACH", 99.0)]
    assert land(("a", 20, 250, 0, 4)) == found
    for _ in range(2):
        paging.finish(spark, root)
        sent = sorted((r.host, r.window_start.minute, r.notice) for r in paging.sent(spark, root).collect())
        assert sent == [("a", 1, "BREACH"), ("a", 4, "RECOVERED"), ("b", 0, "BREACH")]


def test_nothing_to_finish(spark, scratch):
    paging.finish(spark, os.path.join(scratch, "empty"))
    assert paging.sent(spark, os.path.join(scratch, "empty")).count() == 0
