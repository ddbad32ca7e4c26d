"""Parallel reading of JSON array files against the standard library, across small ranges."""

import io
import json
import random

import pytest
from chunkmill.plans import json_chunks
from chunkmill.sources import json_files

VALUES = ['"a,]["', r'"\\"', r'"\"],["', r'"x\\\""', '{"k": [1, {"b": "}"}], "k": 1.50}', "[]", "[[],[[ ]]]", "1e5", "null", "-0.0", '"é漢"', '""', "{ }"]
BROKEN = ["", " ", "1", "{}", "[1] 2", "[1][2]", "[1,]", "[,1]", "[1,,2]", "[1", "[1}", "{1]", '["a]', "[{]}]", "]", "[1]]", "x[1]", r"[\"]", "[01]", "[1 2]",
          '["a" "b"]', "[NaN]", '{"a":[1]}', "[[1]"]


def read_in_ranges(data: bytes, size: int):
    """All elements of ``data``, each range read on its own from the state that the sums give."""
    file = io.BytesIO(data)
    quotes = depth = opens = 0
    found = []
    for start in range(0, max(len(data), 1), size):
        inside = quotes % 2 == 1
        found += json_files.range_elements(file, start, min(start + size, len(data)), inside, depth, opens > 0)
        seen, *effects = json_files.range_effect(file, start, start + size)
        quotes, depth, opens = quotes + seen, depth + effects[2 * inside], opens + effects[2 * inside + 1]
    if not opens:
        raise ValueError("no array")
    return [value for _, value in sorted(found)]


def test_one_feed_is_chunked_or_refused_whole(spark, tmp_path):
    (tmp_path / "feed.json").write_text(json.dumps([{"id": i, "note": "n" * (i % 50)} for i in range(3000)], indent=1))
    chunks = sorted(json_chunks.chunk_json_feed_file(spark, str(tmp_path), limit=4096).collect())
    assert [c.first_seq for c in chunks] == [0, *[c.last_seq + 1 for c in chunks[:-1]]] and chunks[-1].last_seq == 2999
    assert all(c.n_bytes <= 4097 for c in chunks)
    (tmp_path / "other.json").write_text("[1, 2")
    with pytest.raises(ValueError, match="other.json"):
        json_chunks.chunk_json_feed_file(spark, str(tmp_path))
