"""Streaming jobs equal their batch counterparts, also across a restart with new input."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from chunkmill.plans import kana_jobs, metric_jobs
from chunkmill.streaming import jobs


def staged(data_root, table, parts):
    """A folder holding the first ``parts`` thirds of ``table`` from sf0.01 as separate files."""
    src = pq.read_table(os.path.join(data_root, "sf0.01", f"{table}.parquet"))
    folder = tempfile.mkdtemp(prefix="chunkmill-stream-")
    n = src.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    pq.write_table(src.slice(0, cuts[1]), os.path.join(folder, f"{table}.parquet"))
    for k in range(1, parts):
        pq.write_table(src.slice(cuts[k], cuts[k + 1] - cuts[k]), os.path.join(folder, f"{table}_part{k}.parquet"))
    return folder


def add_part(data_root, folder, table, k):
    src = pq.read_table(os.path.join(data_root, "sf0.01", f"{table}.parquet"))
    n = src.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    pq.write_table(src.slice(cuts[k], cuts[k + 1] - cuts[k]), os.path.join(folder, f"{table}_part{k}.parquet"))


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_fullwidth_stream_restart(spark, data_root):
    folder = staged(data_root, "kana_records", 2)
    first = jobs.fullwidth_records_stream(spark, folder, run_id="restart")
    add_part(data_root, folder, "kana_records", 2)
    final = jobs.fullwidth_records_stream(spark, folder, run_id="restart")
    batch = kana_jobs.to_fullwidth_records(spark, os.path.join(data_root, "sf0.01"))
    assert rows(final) == rows(batch)


def test_alert_stream_restart(spark, data_root):
    folder = staged(data_root, "jvm_snapshots", 2)
    jobs.blocked_thread_alerts_stream(spark, folder, run_id="restart")
    add_part(data_root, folder, "jvm_snapshots", 2)
    final = jobs.blocked_thread_alerts_stream(spark, folder, run_id="restart")
    batch = metric_jobs.blocked_thread_alerts(spark, os.path.join(data_root, "sf0.01"))
    assert rows(final) == rows(batch)


def test_recent_logs_stream_restart(spark, data_root):
    folder = staged(data_root, "log_events", 2)
    jobs.recent_logs_stream(spark, folder, capacity=50, lines=20, run_id="restart")
    add_part(data_root, folder, "log_events", 2)
    final = jobs.recent_logs_stream(spark, folder, capacity=50, lines=20, run_id="restart")
    ev = pd.read_parquet(os.path.join(data_root, "sf0.01", "log_events.parquet")).drop_duplicates(["host", "seq"])
    want = set()
    for host, g in ev.groupby("host"):
        want |= {(host, int(s)) for s in g.sort_values("seq").seq.tail(20)}
    assert {(r.host, r.seq) for r in final.collect()} == want


def test_arrivals_once_per_path(spark, data_root):
    folder = staged(data_root, "uploads", 2)
    jobs.file_arrivals_stream(spark, folder, run_id="restart")
    add_part(data_root, folder, "uploads", 2)
    final = jobs.file_arrivals_stream(spark, folder, run_id="restart").collect()
    up = pd.read_parquet(os.path.join(data_root, "sf0.01", "uploads.parquet"))
    assert sorted(r.path for r in final) == sorted(set(up.path))
    assert all(r.size == len(r.content) and r.event == "upload" for r in final)
