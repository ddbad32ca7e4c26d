"""Metric snapshot jobs against plain-Python models over the parsed JSON bodies."""

import json
import math
import os

import pandas as pd
import pytest

from chunkmill.plans import metric_jobs


def snapshots(data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "jvm_snapshots.parquet"))
    out = {}
    for host, at, body in zip(raw.host, raw.collected_at, raw.body):
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            out[(host, int(at))] = doc
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, snapshots(data_dir)


def test_gc_activity_deltas(spark, case):
    data_dir, snaps = case
    expected = set()
    by_host = {}
    for (host, at), doc in snaps.items():
        by_host.setdefault(host, []).append((at, doc))
    for host, items in by_host.items():
        items.sort(key=lambda x: x[0])
        for (pat, prev), (at, cur) in zip(items, items[1:]):
            pstart = (prev.get("runtime") or {}).get("startTime")
            start = (cur.get("runtime") or {}).get("startTime")
            before = {g.get("name"): g for g in prev.get("gc") or []}
            for g in cur.get("gc") or []:
                p = before.get(g.get("name"))
                c, t = g.get("collectionCount"), g.get("collectionTime")
                lower = p is not None and ((c is not None and p.get("collectionCount") is not None and c < p["collectionCount"])
                                           or (t is not None and p.get("collectionTime") is not None and t < p["collectionTime"]))
                restarted = start != pstart or lower
                fresh = restarted or p is None
                dc = c if fresh else (None if c is None or p.get("collectionCount") is None else c - p["collectionCount"])
                dt = t if fresh else (None if t is None or p.get("collectionTime") is None else t - p["collectionTime"])
                expected.add((host, at, g.get("name"), pat, dc, dt, bool(restarted)))
    got = {tuple(r) for r in metric_jobs.gc_activity_deltas(spark, data_dir).collect()}
    assert got == expected


def test_memory_areas_and_thread_states(spark, case):
    data_dir, snaps = case
    areas = metric_jobs.memory_area_metrics(spark, data_dir).collect()
    want = set()
    for (host, at), doc in snaps.items():
        mem = doc.get("memory") or {}
        for k in ("heap", "nonHeap"):
            u = mem.get(k)
            if u is not None:
                want.add((host, at, k, "total", None, u.get("init"), u.get("used"), u.get("committed"),
                          u.get("max"), None, None))
        for p in doc.get("memoryPools") or []:
            u = p.get("usage") or {}
            want.add((host, at, p.get("name"), "pool", p.get("type"), u.get("init"), u.get("used"),
                      u.get("committed"), u.get("max"), (p.get("peakUsage") or {}).get("used"),
                      (p.get("collectionUsage") or {}).get("used")))
    assert len(areas) == len(want)
    assert {tuple(r) for r in areas} == want
    states = {(r.host, r.collected_at, r.state): r.threads
              for r in metric_jobs.thread_state_counts(spark, data_dir).collect()}
    want = {(h, a, s): n for (h, a), doc in snaps.items()
            for s, n in ((doc.get("threads") or {}).get("states") or {}).items()}
    assert states == want


def test_heap_quantiles_are_close_ranks(spark, case):
    data_dir, snaps = case
    used = {}
    for (host, _), doc in snaps.items():
        u = ((doc.get("memory") or {}).get("heap") or {}).get("used")
        if u is not None:
            used.setdefault(host, []).append(u)
    for row in metric_jobs.heap_used_quantiles(spark, data_dir).collect():
        values = sorted(used[row.host])
        n = len(values)
        assert row.n == n and row.max_used == values[-1]
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.p50_used), (0.95, row.p95_used), (0.99, row.p99_used)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - target) <= slack for r in ranks), (row.host, q)
        assert row.p50_used <= row.p95_used <= row.p99_used <= row.max_used


def test_host_hourly_health(spark, case):
    data_dir, snaps = case
    logs = pd.read_parquet(os.path.join(data_dir, "log_events.parquet")).drop_duplicates(["host", "seq"])
    rows = {}
    for host, ms, level in zip(logs.host, logs.epoch_millis, logs.level):
        key = (host, ms // 3_600_000)
        err = level is not None and level.strip().upper() in ("ERROR", "FATAL")
        rows.setdefault(key, [0, 0, None, None])[0] += int(err)
    for (host, at), doc in snaps.items():
        r = rows.setdefault((host, at // 3_600_000), [0, 0, None, None])
        r[1] += 1
        heap = (doc.get("memory") or {}).get("heap") or {}
        if heap.get("max") and heap["max"] > 0 and heap.get("used") is not None:
            ratio = heap["used"] / heap["max"]
            r[2] = ratio if r[2] is None else max(r[2], ratio)
        blocked = ((doc.get("threads") or {}).get("states") or {}).get("BLOCKED", 0)
        r[3] = blocked if r[3] is None else max(r[3], blocked)
    got = metric_jobs.host_hourly_health(spark, data_dir).collect()
    assert len(got) == len(rows)
    for g in got:
        want = rows[(g.host, int(g.hour.timestamp() * 1000) // 3_600_000)]
        assert [g.error_events, g.snapshots, g.max_blocked] == [want[0], want[1], want[3]]
        assert (g.max_heap_ratio is None and want[2] is None) or abs(g.max_heap_ratio - want[2]) < 1e-12


def test_latest_host_metrics_merge_is_replay_safe(spark, case, tmp_path):
    data_dir, snaps = case
    table = str(tmp_path / "history")
    first = sorted(map(tuple, metric_jobs.latest_host_metrics_merge(spark, data_dir, table).collect()))
    again = sorted(map(tuple, metric_jobs.latest_host_metrics_merge(spark, data_dir, table).collect()))
    assert first == again
    latest = {}
    for (host, at) in snaps:
        latest[host] = max(latest.get(host, at), at)
    assert {(r[0], r[1]) for r in first} == set(latest.items())


def test_heap_pressure_windows(spark, case):
    data_dir, snaps = case
    hour, step = 3_600_000, 600_000
    want = {}
    for (host, at), doc in snaps.items():
        heap = (doc.get("memory") or {}).get("heap") or {}
        if not heap.get("max") or heap["max"] <= 0 or heap.get("used") is None:
            continue
        ratio = heap["used"] / heap["max"]
        start = (at // step) * step - hour + step
        while start <= at:
            if start + hour > at:
                w = want.setdefault((host, start), [0, 0, ratio])
                w[0] += 1
                w[1] += ratio > 0.9
                w[2] = max(w[2], ratio)
            start += step
    got = metric_jobs.jvm_heap_pressure_windows(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        n, above, peak = want[(r.host, int(r.window_start.timestamp() * 1000))]
        assert r.snapshots == n and abs(r.share_above - above / n) < 1e-12 and abs(r.max_ratio - peak) < 1e-12


def test_gc_and_buffer_pool_rows(spark, case):
    data_dir, snaps = case
    gc = {(h, a, g.get("name"), g.get("collectionCount"), g.get("collectionTime"), tuple(g.get("memoryPoolNames") or []))
          for (h, a), doc in snaps.items() for g in doc.get("gc") or []}
    got = {(r.host, r.collected_at, r.collector, r.collection_count, r.collection_time_ms, tuple(r.pool_names or []))
           for r in metric_jobs.gc_collector_metrics(spark, data_dir).collect()}
    assert got == gc
    pools = {(h, a, b.get("name"), b.get("count"), b.get("memoryUsed"), b.get("totalCapacity"))
             for (h, a), doc in snaps.items() for b in doc.get("bufferPools") or []}
    got = {tuple(r) for r in metric_jobs.buffer_pool_metrics(spark, data_dir).collect()}
    assert got == pools


def test_restart_incidents(spark, case):
    data_dir, snaps = case
    events = {}
    logs = pd.read_parquet(os.path.join(data_dir, "log_events.parquet"))
    for host, seq, at, level, message in zip(logs.host, logs.seq, logs.epoch_millis, logs.level, logs.message):
        if level and level.strip(" ").upper() in ("ERROR", "FATAL"):
            events.setdefault(host, {})[seq] = (at, seq, message)
    by_host = {}
    for (host, at), doc in sorted(snaps.items()):
        if (doc.get("runtime") or {}).get("startTime") is not None:
            by_host.setdefault(host, []).append((at, doc))
    expected = set()
    for host, items in by_host.items():
        for (seen, old), (at, new) in zip(items, items[1:]):
            start = new["runtime"]["startTime"]
            if start != old["runtime"]["startTime"]:
                heap = (old.get("memory") or {}).get("heap") or {}
                logged = sorted(e for e in events.get(host, {}).values() if start - 3_600_000 <= e[0] < start)
                expected.add((host, at, start, seen, heap["used"] / heap["max"] if heap.get("max", 0) > 0 else None,
                              ((old.get("threads") or {}).get("states") or {}).get("BLOCKED", 0), len(logged), logged[-1][2] if logged else None))
    assert {tuple(r) for r in metric_jobs.jvm_restart_incidents(spark, data_dir).collect()} == expected
    assert expected


def test_errors_before_a_restart_at_the_edges(spark):
    body = lambda start, most: json.dumps({"runtime": {"startTime": start}, "memory": {"heap": {"used": 5, "max": most}}})
    raw = spark.createDataFrame([("h", 1, body(0, -1)), ("h", 9_000_000, body(8_000_000, 10)), ("h", 9_000_001, body(8_000_000, 10))],
                                "host string, collected_at long, body string")
    # Made-up messages around the hour before the restart.
    logs = [("h", 1, 4_399_999, "ERROR", "early"), ("h", 2, 4_400_000, " error ", "first"), ("h", 3, 7_999_999, "FATAL", "tie"),
            ("h", 4, 7_999_999, "Fatal", None), ("h", 4, 7_999_999, "Fatal", None), ("h", 5, 8_000_000, "ERROR", "late"), ("g", 6, 5_000_000, "ERROR", "other")]
    events = spark.createDataFrame(logs, "host string, seq long, epoch_millis long, level string, message string")
    found = metric_jobs.restart_incidents(metric_jobs.parse_snapshots(raw), events).collect()
    assert [tuple(r) for r in found] == [("h", 9_000_000, 8_000_000, 1, None, 0, 3, None)]
