"""Whole-file CSV imports against a reader that takes one character at a time."""

import os
import random
import tempfile

import pytest

from chunkmill.plans import import_jobs
from tests.test_quoted_csv import records_model


def values_model(record):
    fields, at = [""], 0
    state = "start"
    while at < len(record):
        char = record[at]
        if state == "quoted":
            if record[at:at + 2] == '""':
                fields[-1] += '"'
                at += 1
            elif char == '"':
                state = "plain"
            else:
                fields[-1] += char
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "start"
        else:
            fields[-1] += char
            state = "plain"
        at += 1
    return fields


def import_model(files):
    """({(path, seq): values}, {rejected path: line of its first broken record})."""
    rows, rejected = {}, {}
    for path, lines in files.items():
        records = records_model(lines)
        if records and records[0][2].startswith("\ufeff"):
            records[0] = (*records[0][:2], records[0][2][1:], records[0][3])
        records = [(line, values_model(text), closed) for line, _, text, closed in records if text]
        broken = [line for line, values, closed in records if not closed or len(values) != len(records[0][1])]
        if broken:
            rejected[path] = broken[0]
        else:
            rows |= {(path, seq): values for seq, (_, values, _) in enumerate(records[1:])}
    return rows, rejected


def table(spark, files):
    return spark.createDataFrame([(p, n, t) for p, lines in files.items() for n, t in lines],
                                 "source string, line_no long, text string").repartition(3)


def rows_of(df):
    got = [((r.path, r.seq), r.fields) for r in df.collect()]
    assert len(got) == len(dict(got))
    return dict(got)


def test_import_equals_a_reader_by_character(spark):
    rng = random.Random(4)
    files = {f"f{i}": [(n, "".join(rng.choices(['"', ",", "a", "\ufeff", " "], [2, 2, 3, 1, 1], k=rng.randint(0, 4))))
                       for n in range(rng.randint(1, 5))] for i in range(400)}
    files |= {"good": [(0, '\ufeff"a",b'), (1, '"x ""y""\n",'), (2, ""), (3, '"1'), (4, ',2"z,3')], "header": [(0, "a")]}
    target = tempfile.mkdtemp(prefix="chunkmill-import-")
    rejected = import_jobs.import_files(table(spark, files), target, limit=8).collect()
    rows, broken = import_model(files)
    assert len({path for path, _ in rows}) > 50 and len(broken) > 50
    assert rows_of(import_jobs.imported(spark, target)) == rows
    assert {r.path: r.line_no for r in rejected} == broken


def test_repeated_and_failed_loads(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="chunkmill-import-")
    first, second = {"a": [(0, "h"), (1, "1"), (2, "1")]}, {"b": [(0, "h"), (1, "2")]}
    import_jobs.import_files(table(spark, first), target)
    with monkeypatch.context() as patch:
        patch.setattr(import_jobs, "write_atomic", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            import_jobs.import_files(table(spark, second), target)
    assert len(os.listdir(os.path.join(target, "parts"))) == 1
    import_jobs.import_files(table(spark, first | second), target)
    assert rows_of(import_jobs.imported(spark, target)) == {("a", 0): ["1"], ("a", 1): ["1"], ("b", 0): ["2"]}


def test_chunks_stay_below_the_limit(spark):
    target = tempfile.mkdtemp(prefix="chunkmill-import-")
    lines = [(0, "h")] + [(n, "x" * (n % 30 + 1)) for n in range(1, 300)]
    import_jobs.import_files(table(spark, {"f": lines}), target, limit=100)
    sizes, last = {}, 0
    for r in sorted(import_jobs.imported(spark, target).collect(), key=lambda r: r.seq):
        assert r.chunk_id >= last
        last = r.chunk_id
        sizes[last] = sizes.get(last, 0) + len(r.fields[0])
    assert max(sizes.values()) <= 100


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_landed_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{data_dir}/file_lines.parquet").where("lower(path) LIKE '%.csv'").toPandas()
    files = {path: list(zip(g.line_no, g.text)) for path, g in lines.sort_values("line_no").groupby("path")}
    assert rows_of(import_jobs.import_whole_csv_files(spark, data_dir)) == import_model(files)[0]
