"""Engine, sink and producer running side by side; all records here are made up."""

from pyspark.sql import functions as F
from helpers import records, sample


def test_a_batch_that_runs_again_is_published_once(spark, scratch):
    from fleetpulse.sources.sinks import publish_batch, read_record_folder

    keyed = spark.range(0, 900, numPartitions=300).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    for batch in (8_388_608, 8_388_609, 8_388_609):
        publish_batch(keyed, f"{scratch}/topic", batch)
    offsets = sorted(r.offset for r in read_record_folder(spark, f"{scratch}/topic").select("offset").collect())
    assert offsets == [(batch << 31) + k for batch in (8_388_608, 8_388_609) for k in range(900)]
