"""CSV records with quoted line breaks against a reader that takes one character at a time."""

import random

import pandas as pd
import pytest

from chunkmill.operators.quoted_csv import csv_records, ends_quoted
from chunkmill.plans import csv_chunks
from tests.models import csv_chunks_model, same_rows


def records_model(lines):
    """[(first line, last line, text, closed)] of a file's (line_no, text) rows, character by character."""
    out, state = [], "start"
    for number, (line_no, text) in enumerate(lines):
        if state != "quoted":
            out.append([line_no, line_no, text, True])
            state = "start"
        else:
            out[-1][1:3] = line_no, f"{out[-1][2]}\n{text}"
        chars = text[1:] if number == 0 and text.startswith("\ufeff") else text
        at = 0
        while at < len(chars):
            if state == "quoted":
                if chars[at:at + 2] == '""':
                    at += 1
                elif chars[at] == '"':
                    state = "plain"
            elif chars[at] == '"' and state == "start":
                state = "quoted"
            else:
                state = "start" if chars[at] == "," else "plain"
            at += 1
        out[-1][3] = state != "quoted"
    return [tuple(r) for r in out]


def test_records_equal_a_reader_by_character(spark):
    rng = random.Random(6)
    files = {f"f{i}": ["".join(rng.choices(['"', ",", "a", "\ufeff", ""], k=rng.randint(0, 7))) for _ in range(rng.randint(1, 25))] for i in range(120)}
    files |= {"plain": ["a,b", "", "1,2"], "mark": ['\ufeff"a', 'b",c', "x"]}
    rows = [(name, 3 * i, text) for name, lines in files.items() for i, text in enumerate(lines)]
    table = spark.createDataFrame(rows, "source string, line_no long, text string").repartition(4)
    found = {}
    for r in csv_records(table).collect():
        found.setdefault(r.source, []).append((r.line_no, r.last_line_no, r.text, r.closed))
    assert {name: sorted(got) for name, got in found.items()} == {
        name: records_model([(3 * i, t) for i, t in enumerate(lines)]) for name, lines in files.items()}


def test_a_long_quoted_line_is_read_in_one_pass():
    assert ends_quoted('"' + '""' * 200_000, False) and not ends_quoted("," * 200_000, False)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_chunks_of_records_equal_a_sequential_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{data_dir}/file_lines.parquet").dropDuplicates(["path", "line_no"]).where("lower(path) LIKE '%.csv'").toPandas()
    rows = []
    for path, group in lines.sort_values("line_no").groupby("path"):
        rows += [(path, first, last, text) for first, last, text, _ in records_model(list(zip(group.line_no, group.text)))]
    records = pd.DataFrame(rows, columns=["path", "line_no", "last", "text"])
    expected = csv_chunks_model(records, 16384).merge(
        records[["path", "line_no", "last"]], left_on=["path", "last_line_no"], right_on=["path", "line_no"])
    expected["last_line_no"] = expected["last"]
    assert same_rows(csv_chunks.chunk_csv_by_size_quoted(spark, data_dir).toPandas(), expected.drop(columns=["line_no", "last"]), ["path", "chunk_id"])
