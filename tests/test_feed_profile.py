"""Field profile of JSON feeds against counts by Python's own JSON reader."""

import json

import pytest

from chunkmill.plans import feed_profile
from chunkmill.plans.json_chunks import read_json_elements


class Decimal(str):
    """Marks a number written with a point or an exponent."""


def profile_model(rows):
    items = [(source, json.loads(value, parse_float=Decimal)) for source, value in rows if value.startswith("{")]
    out = {}
    for source, item in items:
        for name, value in item.items():
            kind = {type(None): 0, bool: 1, int: 2, Decimal: 3, str: 4, list: 5, dict: 6}[type(value)]
            have, sources, kinds, sizes = out.setdefault(name, ([], set(), [0] * 7, []))
            have.append(1)
            sources.add(source)
            kinds[kind] += 1
            if kind == 4:
                sizes.append(len(value.encode()))
    return {name: (len(have), len(items) - len(have), len(sources), *kinds, max(sizes, default=None))
            for name, (have, sources, kinds, sizes) in out.items()}


def result(df):
    return {r.field: tuple(r)[1:] for r in df.collect()}


def test_odd_items(spark):
    rows = [("a", '{"x":1,"X":1e3,"x":"\\u00e4,}"}'), ("a", "{}"), ("a", "[1]"), ("b", '{"x":null,"":{"x":[1]},"n":-0.5}'),
            ("b", '{"\\u0078":[{"y":"}"}],"n":-7,"t":true}'), ("b", '"{"'), ("c", '{"t":false,"x":""}')]
    found = result(feed_profile.field_profile(spark.createDataFrame(rows, "source string, value string")))
    assert found == profile_model(rows)
    assert found["x"] == (4, 1, 3, 1, 0, 0, 0, 2, 1, 0, 4)


def test_deep_values_and_half_surrogates():
    deep = "[" * 100_000 + "]" * 100_000
    assert feed_profile.own_fields('{"a":%s,"\\ud800":"\\udc00"}' % deep) == {"a": ("arrays", None), "\ufffd": ("strings", 3)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_received_feeds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [(r.path, r.value) for r in read_json_elements(spark, data_dir).select("path", "value").collect()]
    found = result(feed_profile.feed_field_profile(spark, data_dir))
    assert found == profile_model(rows) and found
