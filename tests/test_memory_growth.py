"""Memory growth per JVM run against a least-squares fit by numpy."""

import json
import os

import numpy as np
import pandas as pd
import pytest

from chunkmill.plans import metric_jobs


def growth_model(table):
    runs = {}
    for row in table.drop_duplicates(["host", "collected_at"]).itertuples():
        try:
            body = json.loads(row.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict):
            continue
        used = [(pool.get("collectionUsage") or {}).get("used") for pool in body.get("memoryPools") or []]
        used = [one for one in used if one is not None]
        start = (body.get("runtime") or {}).get("startTime")
        if used and start is not None:
            heap = ((body.get("memory") or {}).get("heap") or {}).get("max")
            runs.setdefault((row.host, start), []).append((row.collected_at, sum(used), heap))
    out = {}
    for run, points in runs.items():
        points.sort(key=lambda point: point[0])
        at, used, heap = zip(*points)
        hours = (np.array(at) - run[1]) / 3.6e6
        slope = np.polyfit(hours - hours.mean(), np.array(used, dtype=float), 1)[0] if len(points) > 1 else None
        full = (heap[-1] - used[-1]) / slope if slope and slope > 0 and heap[-1] and heap[-1] > 0 else None
        out[run] = (len(points), at[0], at[-1], used[-1], slope, full)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_growth_equals_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = growth_model(pd.read_parquet(os.path.join(data_dir, "jvm_snapshots.parquet")))
    found = {(r.host, r.start_time): tuple(r)[2:] for r in metric_jobs.jvm_memory_growth(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and found
    for run, values in expected.items():
        assert found[run][:4] == values[:4]
        for got, want in zip(found[run][4:], values[4:]):
            assert (got is None) == (want is None) and (want is None or got == pytest.approx(want, rel=1e-6, abs=1e-3))
