"""Files assembled from a stream of slices equal a plain reading of all slices at once."""

import base64
import hashlib
import os
import tempfile

import pandas as pd
import pytest

from chunkmill.streaming.transfers import assemble_transfers_stream, target_of

FIELDS = ["path", "slice_no", "offset", "read_bytes", "done", "content"]


def expected(table):
    out = {}
    for transfer, rows in table.groupby("transfer_id"):
        rows = rows.drop_duplicates(FIELDS).sort_values("slice_no")
        slices, data, good = rows.slice_no.nunique(), b"", rows.path.nunique() == 1
        good &= list(rows.slice_no) == list(range(len(rows))) and list(rows.done) == [False] * (len(rows) - 1) + [True]
        for row in rows.itertuples():
            try:
                part = base64.b64decode(row.content, validate=True)
            except ValueError:
                part, good = b"", False
            data += part
            good &= len(part) == row.read_bytes and len(data) == row.offset
        out[transfer] = (("complete", rows.path.iloc[0], slices, len(data), hashlib.md5(data).hexdigest()) if good
                         else ("abandoned", None, slices, None, None))
    return out


def outcome(df):
    return {r.transfer_id: tuple(r)[1:] for r in df.collect()}


def put(table, folder, name):
    table.to_parquet(os.path.join(folder, name), coerce_timestamps="us", allow_truncated_timestamps=True)


def slices(transfer, path, parts):
    """Made-up slices of one transfer."""
    rows, end = [], 0
    for number, part in enumerate(parts):
        end += len(part)
        rows.append((transfer, path, number, end, len(part), number == len(parts) - 1, base64.b64encode(part).decode()))
    table = pd.DataFrame(rows, columns=["transfer_id", *FIELDS])
    return table.assign(sent_at=pd.Timestamp("2026-01-01", tz="UTC"))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_restart(spark, odd_dir, seed):
    table = pd.read_parquet(os.path.join(odd_dir, "upload_slices.parquet")).sample(frac=1, random_state=seed)
    folder, half = tempfile.mkdtemp(prefix="chunkmill-stream-"), len(table) // 2
    put(table[:half], folder, "upload_slices.parquet")
    assert outcome(assemble_transfers_stream(spark, folder, run_id=f"transfers-{seed}")) == expected(table[:half])
    put(table[half:], folder, "upload_slices_part1.parquet")
    assert outcome(assemble_transfers_stream(spark, folder, run_id=f"transfers-{seed}")) == expected(table)


def test_withdrawn_set_aside_and_expired(spark):
    folder = tempfile.mkdtemp(prefix="chunkmill-stream-")
    good, outside, empty = slices(1, "a/b.txt", [b"one", b"two"]), slices(2, "../../x", [b"x"]), slices(3, "/empty", [b""])
    unfinished = slices(4, "late", [b"1", b"2", b"3"])
    put(pd.concat([good, outside, empty, unfinished[1:]]), folder, "upload_slices.parquet")
    run = dict(run_id="transfers-odd", idle_seconds=3600)
    first = outcome(assemble_transfers_stream(spark, folder, **run))
    assert {k: v[0] for k, v in first.items()} == {1: "complete", 2: "complete", 3: "complete", 4: "abandoned"}
    root = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "runs", "assemble_transfers_stream", "transfers-odd", "out")
    assert open(os.path.join(root, "files/1/a/b.txt"), "rb").read() == b"onetwo"
    assert open(os.path.join(root, "set_aside/2"), "rb").read() == b"x"
    assert not os.path.exists(os.path.join(root, "files/4"))
    changed = good[:1].assign(content=base64.b64encode(b"ONE").decode())
    put(pd.concat([changed, unfinished[:1]]), folder, "upload_slices_part1.parquet")
    second = outcome(assemble_transfers_stream(spark, folder, **run))
    assert second[1] == ("abandoned", None, 2, None, None)
    assert second[4] == ("complete", "late", 3, 3, hashlib.md5(b"123").hexdigest())
    assert not os.path.exists(os.path.join(root, "files/1/a/b.txt"))


def test_expired_transfer_starts_anew(spark):
    folder = tempfile.mkdtemp(prefix="chunkmill-stream-")
    parts, whole = slices(1, "f", [b"a", b"b"]), slices(2, "g", [b"c"])
    put(pd.concat([parts[:1], whole]), folder, "upload_slices.parquet")
    run = dict(run_id="transfers-expired", idle_seconds=0)
    assemble_transfers_stream(spark, folder, **run)
    put(slices(3, "h", [b"d"]), folder, "upload_slices_part1.parquet")
    assemble_transfers_stream(spark, folder, **run)
    put(pd.concat([parts[1:], whole.assign(path="other")]), folder, "upload_slices_part2.parquet")
    last = outcome(assemble_transfers_stream(spark, folder, **run))
    assert {k: v[0] for k, v in last.items()} == {1: "abandoned", 2: "complete", 3: "complete"}
    assert last[2][1] in ("g", "other")


def test_targets():
    assert target_of("/r", 5, "/a//b") == "/r/files/5/a/b"
    for path in ("..", "a/../..", "", "x" * 300, "a\0b"):
        assert target_of("/r", 5, path) == "/r/set_aside/5"
