"""Alerts on versions that are not indexed in time.  All versions are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time

from metricloom.sources.catalog import KB_CHANGES
from metricloom.streaming.kb_stream import change_stream
from metricloom.streaming.lag_alerts import LagAlerts

START = dt.datetime(2024, 1, 1)
LOG = "change_id long, indexed_at timestamp_ntz"
# Minutes from arrival to each entry of the index log.
ENTRIES = {1: [5], 2: [60], 3: [61], 4: [], 5: [200, 30], 6: [70, 90]}
LATE = {3, 4, 6}


def version(i, arrived=START):
    row = {"change_id": i, "batch_id": 1, "doc_id": f"d{i}", "title": "t", "content": "c", "category": "x", "last_updated": START, "arrived_at": arrived}
    return tuple(row[f.name] for f in KB_CHANGES.schema)


def start(spark, root, alerts, **options):
    changes = change_stream(spark, f"{root}/changes", max_files_per_trigger=2)
    log = spark.readStream.schema(LOG).option("maxFilesPerTrigger", 2).parquet(f"{root}/log")
    return alerts.watch(changes, log, f"{root}/progress", **options)


def test_order_replays_and_restarts_do_not_matter(spark, tmp_path):
    deliveries = [("changes", version(i), KB_CHANGES.schema) for i in ENTRIES]
    invalid = tuple(None if f.name == "title" else v for f, v in zip(KB_CHANGES.schema, version(7)))
    entries = [("log", (i, START + dt.timedelta(minutes=m)), LOG) for i, ms in ENTRIES.items() for m in ms]
    for seed in (1, 2):
        root = tmp_path / str(seed)
        rows = deliveries + entries + deliveries[2:5] + entries[:3] + [("changes", invalid, KB_CHANGES.schema)]
        random.Random(seed).shuffle(rows)
        rows = [deliveries[0], entries[-1], *rows]  # both folders exist from the start
        alerts = LagAlerts(spark, f"{root}/alerts")
        for part in (rows[:9], rows[9:]):  # the second part arrives after a stop
            for folder, row, schema in part:
                spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/{folder}")
            start(spark, root, alerts, trigger={"availableNow": True}, ended=True).awaitTermination()
        found = alerts.alerts().collect()
        assert sorted(r.change_id for r in found) == sorted(LATE)
        assert {(r.arrived_at, r.due_at) for r in found} == {(START, START + dt.timedelta(hours=1))}
        assert {r.doc_id for r in found} == {f"d{i}" for i in LATE}


def test_an_alert_is_raised_when_the_time_is_over_without_new_rows(spark, tmp_path):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [version(1, now), version(2, now), version(3, now + dt.timedelta(days=1))]
    spark.createDataFrame(rows, KB_CHANGES.schema).write.parquet(f"{tmp_path}/changes")
    spark.createDataFrame([(2, now)], LOG).write.parquet(f"{tmp_path}/log")
    alerts = LagAlerts(spark, f"{tmp_path}/alerts", dt.timedelta(seconds=20))
    query = start(spark, tmp_path, alerts, trigger={"processingTime": "1 second"})
    try:
        stop = time.monotonic() + 90
        while not (found := alerts.alerts().collect()) and time.monotonic() < stop:
            time.sleep(1)
    finally:
        query.stop()
    assert [r.change_id for r in found] == [1]
    assert dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) >= found[0].due_at


def test_versions_are_judged_together_but_each_by_itself(spark, tmp_path):
    ids = [-1, 0, 1, 63, 64, 10**15 + 1, *range(100, 400)]
    spark.createDataFrame([version(i) for i in ids], KB_CHANGES.schema).write.parquet(f"{tmp_path}/changes")
    in_time = [i for i in ids if i % 3 == 0]
    spark.createDataFrame([(i, START) for i in in_time], LOG).write.parquet(f"{tmp_path}/log")
    alerts = LagAlerts(spark, f"{tmp_path}/alerts")
    query = start(spark, tmp_path, alerts, trigger={"availableNow": True}, ended=True)
    query.awaitTermination()
    found = alerts.alerts().collect()
    assert {(r.change_id, r.doc_id) for r in found} == {(i, f"d{i}") for i in ids if i % 3}
    entries = max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators)
    assert entries < len(ids) / 10
