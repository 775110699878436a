"""Reports against plain Python over the same accepted records and windows."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import ingest
from fleetpulse.operators.quantiles import exact_percentiles
from fleetpulse.plans import engine, reports
from fleetpulse.sources.tables import read_table
from helpers import records


def ranked(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


@pytest.mark.parametrize("ranges", [3, 1024])
def test_percentiles_of_skewed_groups(spark, ranges):
    rng = random.Random(1)
    groups = {"hot": [round(rng.gauss(0, 9), 2) for _ in range(3000)], "one": [-0.5], "same": [2.0] * 50,
              "wide": [-1.7e308, 1.7e308, 0.0, 5e-324, 1.0, 1.0000000000000002], "far": [1e12] + [k / 7 for k in range(99)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g STRING, value DOUBLE")
    found = exact_percentiles(rows, ["g"], (1, 50, 95, 99, 100), lambda df: df.checkpoint(), ranges=ranges)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        g: tuple(ranked(values, p) for p in (1, 50, 95, 99, 100)) for g, values in groups.items()}


def test_daily_report_equals_sorted_groups(spark, odd_dir):
    accepted = ingest.accepted_records(read_table(spark, odd_dir, "raw_metrics_days"))
    groups = defaultdict(list)
    for r in accepted.collect():
        groups[r.key, r.metric_name, r.record_ts.date()].append(r.value)
    rows = reports.daily_host_report(spark, odd_dir).collect()
    assert {(r.host, r.metric_name, r.date) for r in rows} == set(groups) and len(rows) == len(groups)
    assert max(map(len, groups.values())) > 10
    for r in rows:
        values = groups[r.host, r.metric_name, r.date]
        before = groups.get((r.host, r.metric_name, r.date - timedelta(days=1)))
        assert (r.samples, r.min, r.p50, r.p95, r.p99, r.max) == (
            len(values), min(values), ranked(values, 50), ranked(values, 95), ranked(values, 99), max(values))
        assert r.avg == pytest.approx(math.fsum(values) / len(values))
        assert r.previous_avg == (pytest.approx(math.fsum(before) / len(before)) if before else None)


def test_incidents_cover_every_breaching_window_once(spark, small_dir):
    minute = timedelta(minutes=1)
    windows = {(r.host, r.window_start): r for r in engine.breaching_windows(spark, small_dir).collect()}
    covered = []
    for r in reports.breach_incidents(spark, small_dir).collect():
        own = [(r.host, r.started + k * minute) for k in range(r.windows)]
        covered += own
        assert r.ended == r.started + r.windows * minute
        assert (r.host, r.started - minute) not in windows and (r.host, r.ended) not in windows
        assert r.samples == sum(windows[k]["count"] for k in own) and r.peak == max(windows[k].avg for k in own)
        assert r.avg == pytest.approx(sum(windows[k].avg * windows[k]["count"] for k in own) / r.samples)
        assert r.severity == ("CRITICAL" if r.peak > 90 else "WARNING")
    assert sorted(covered) == sorted(windows) and len(covered) > 50


def test_incidents_run_across_midnight(spark, scratch):
    rows = [("h", f'{{"host":"h","metric_name":"m","value":{v}}}', 86400 + s, 0, n)
            for n, (s, v) in enumerate([(-70, 90), (-10, 86), (0, 99), (60, 80), (120, 100)])]
    records(spark, rows).write.parquet(f"{scratch}/raw_metrics.parquet")
    found = reports.breach_incidents(spark, scratch).orderBy("started").select("windows", "samples", "peak").collect()
    assert [tuple(r) for r in found] == [(3, 3, 99.0), (1, 1, 100.0)]


def test_threshold_study_counts_windows_and_hosts(spark, small_dir, scratch):
    windows = engine.window_status(spark, small_dir).select("host", "avg").collect()
    for r in reports.threshold_study(spark, small_dir).collect():
        above = [w.host for w in windows if w.avg > r.threshold]
        assert (r.windows, r.hosts, r.share) == (len(above), len(set(above)), pytest.approx(len(above) / len(windows)))
    records(spark, []).write.parquet(f"{scratch}/raw_metrics.parquet")
    assert [tuple(r) for r in reports.threshold_study(spark, scratch).collect()] == [(t, 0, 0, None) for t in reports.THRESHOLDS]


def test_unusual_windows_leave_their_recent_level(spark, odd_dir):
    series = defaultdict(list)
    for r in engine.window_stats_by_metric(spark, odd_dir).collect():
        series[r.host, r.metric_name].append((r.window_start, r.avg))
    expected = {}
    for key, windows in series.items():
        for start, avg in windows:
            recent = [a for s, a in windows if timedelta(0) < start - s <= timedelta(hours=1)]
            if len(recent) >= 5:
                mean = math.fsum(recent) / len(recent)
                spread = math.sqrt(math.fsum((a - mean) ** 2 for a in recent) / len(recent))
                if abs(avg - mean) > 2 * spread + 1e-6:
                    expected[*key, start] = (avg, mean, spread, len(recent))
    rows = reports.unusual_windows(spark, odd_dir, least_windows=5, deviations=2).collect()
    assert {(r.host, r.metric_name, r.window_start): pytest.approx((r.avg, r.expected, r.spread, r.baseline_windows))
            for r in rows} == expected and expected


def test_records_are_parsed_once_for_the_lateness_rule(spark, small_dir):
    plan = engine._marked(spark, small_dir, 60, 10, 1 << 18)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "variant" not in plan


def test_number_labels_keep_their_text(spark):
    texts = ['{"host":7.10,"metric_name":1e2,"value":1}', '{"host":7.10,"x":{"host":9.9},"host":8.200,"metric_name":-0.0,"value":1}',
             '{"host":"7.1","metric_name":12,"value":1}']
    rows = ingest.parse_metrics(records(spark, [("k", t, 1, 0, n) for n, t in enumerate(texts)])).orderBy("offset")
    assert [tuple(r) for r in rows.select("host", "metric_name").collect()] == [("7.10", "1e2"), ("8.200", "-0.0"), ("7.1", "12")]
