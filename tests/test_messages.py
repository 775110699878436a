import json
import os

import pandas as pd

from fleetpulse.operators import ingest
from fleetpulse.plans import engine
from tests.helpers import records, sample


def _tables(spark, scratch, rows):
    folder = os.path.join(scratch, "tables")
    records(spark, rows).write.parquet(os.path.join(folder, "raw_metrics.parquet"))
    return folder


def test_summary_and_alert_wire_format(spark, scratch):
    # Made-up hosts for the test; one key carries a quote to check escaping.
    rows = [
        ('q"h', sample('q"h', "cpu", 85.004), 1, 0, 0),
        ("neg", sample("neg", "cpu", -0.001), 2, 0, 1),
        ("half", sample("half", "cpu", 1.005), 3, 0, 2),
        ("hot", sample("hot", "cpu", 95), 4, 0, 3),
        ("hot", sample("hot", "cpu", 60), 5, 0, 4),
    ]
    tables = _tables(spark, scratch, rows)
    summaries = {r["offset"]: r for r in engine.summary_messages(spark, tables).collect()}
    assert summaries[0]["key"] == 'q"h'
    assert summaries[0]["value"] == (
        '{"host":"q\\"h","metric":"cpu","avg":85.00,"min":85.00,"max":85.00,"count":1,"status":"BREACH"}'
    )
    assert json.loads(summaries[0]["value"])["host"] == 'q"h'
    assert '"avg":0.00,' in summaries[1]["value"] and "-0.00" not in summaries[1]["value"]
    assert '"avg":1.01,' in summaries[2]["value"]
    assert summaries[4]["value"].endswith('"avg":77.50,"min":60.00,"max":95.00,"count":2,"status":"NORMAL"}')
    alerts = {r["offset"]: r["value"] for r in engine.alert_messages(spark, tables).collect()}
    # The hot window alerted on its first update and still ended normal.
    assert sorted(alerts) == [0, 3]
    assert alerts[3] == ('{"type":"THRESHOLD_BREACH","host":"hot","metric":"cpu","avg":95.00,'
                         '"threshold":85.00,"severity":"CRITICAL"}')
    assert alerts[0].endswith('"avg":85.00,"threshold":85.00,"severity":"WARNING"}')


def test_per_second_changelog_keeps_the_last_update_of_each_second(spark, odd_dir):
    updates = engine.window_updates(spark, odd_dir).toPandas()
    kept = engine.window_updates_per_second(spark, odd_dir).toPandas()
    # Brute force: the stream time of every update, from a sequential scan of accepted records.
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_metrics.parquet"))
    accepted = ingest.accepted_records(raw).select("partition", "offset", "record_ts").toPandas()
    accepted = accepted.sort_values(["partition", "offset"])
    accepted["stream_time"] = accepted.groupby("partition")["record_ts"].cummax()
    pdf = updates.merge(accepted[["partition", "offset", "stream_time"]], on=["partition", "offset"])
    pdf["emit_second"] = pdf["stream_time"].dt.floor("s")
    last = pdf.sort_values(["partition", "offset"]).groupby(["host", "window_start", "emit_second"]).tail(1)
    assert len(kept) == len(last)
    assert set(zip(kept["partition"], kept["offset"])) == set(zip(last["partition"], last["offset"]))
    emitted = kept.set_index(["partition", "offset"])["emit_second"].sort_index()
    assert (emitted == last.set_index(["partition", "offset"])["emit_second"].sort_index()).all()


def test_fleet_view_counts_hosts_per_window(spark, small_dir):
    status = engine.window_status(spark, small_dir).toPandas()
    got = engine.breaching_hosts_per_window(spark, small_dir).toPandas().set_index("window_start").sort_index()
    g = status.groupby("window_start")
    expected = pd.DataFrame({
        "hosts": g["host"].nunique(),
        "breaching": g["status"].apply(lambda s: int((s == "BREACH").sum())),
        "critical": g["severity"].apply(lambda s: int((s == "CRITICAL").sum())),
    }).sort_index()
    assert len(got) == len(expected)
    assert (got[["hosts", "breaching", "critical"]].to_numpy() == expected.to_numpy()).all()


def test_severity_changes_follow_each_hosts_windows(spark, odd_dir):
    status = engine.window_status(spark, odd_dir).toPandas().sort_values(["host", "window_start"])
    status["previous"] = status.groupby("host")["severity"].shift()
    expected = status[status["previous"].notna() & (status["previous"] != status["severity"])]
    got = engine.severity_changes(spark, odd_dir).toPandas()
    assert len(got) == len(expected)
    assert set(zip(got["host"], got["window_start"], got["previous_severity"])) == set(
        zip(expected["host"], expected["window_start"], expected["previous"])
    )


def test_silent_hosts_are_the_gaps_between_windows(spark, odd_dir):
    stats = engine.window_stats(spark, odd_dir).toPandas().sort_values(["host", "window_start"])
    stats["silent_from"] = stats.groupby("host")["window_end"].shift()
    gaps = stats[stats["silent_from"] < stats["window_start"]]
    got = engine.silent_hosts(spark, odd_dir).toPandas()
    assert len(got) == len(gaps)
    expected_spans = ((gaps["window_start"] - gaps["silent_from"]).dt.total_seconds() // 60).astype(int)
    assert set(zip(got["host"], got["silent_until"], got["empty_windows"])) == set(
        zip(gaps["host"], gaps["window_start"], expected_spans)
    )


def test_engine_replay_writes_the_final_alerts(spark, odd_dir, scratch):
    out = os.path.join(scratch, "engine")
    summaries = engine.analyze_metrics_batch(spark, odd_dir, output_dir=out)
    written = spark.read.parquet(os.path.join(out, "alerts"))
    expected = engine.alerts_final(spark, odd_dir).select(written.columns)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert written.count() == summaries.filter("status = 'BREACH'").count() > 0


def test_alarms_show_the_average_of_their_alert_message(spark, odd_dir):
    messages = engine.alert_messages(spark, odd_dir).collect()
    alarms = {(r.partition, r.offset): r for r in engine.breach_alarms(spark, odd_dir).collect()}
    assert len(alarms) == len(messages) > 0
    for m in messages:
        shown = m.value.split('"avg":')[1].split(",")[0]
        assert alarms[m.partition, m.offset].alarm == f"ALARM: Host {m.key} breached threshold. Avg CPU: {shown}%"
