"""Two-level numbering, running max, previous row and top-N against pandas."""

import random

import pandas as pd

from chunkmill.operators.ordering import number_rows, running_max, top_n, with_previous


def sample(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    rows, used = [], set()
    for i in range(n):
        src = rnd.choice(["a", "b", "c"])
        key = rnd.choice([rnd.randint(0, 200), rnd.randint(0, 10 ** 6), rnd.randint(0, 10 ** 12)])
        if (src, key) in used:
            continue
        used.add((src, key))
        rows.append((src, key, rnd.randint(1, 9), key if rnd.random() < 0.1 else None))
    df = spark.createDataFrame(rows, "src string, k long, w long, mark long")
    return df, pd.DataFrame(rows, columns=["src", "k", "w", "mark"]).sort_values(["src", "k"])


def test_number_rows_with_tiny_span(spark):
    df, pdf = sample(spark)
    got = number_rows(df, ["src"], "k", sums=["w"], span=4).toPandas().sort_values(["src", "k"])
    pdf["seq"] = pdf.groupby("src").cumcount()
    pdf["w_before"] = pdf.groupby("src").w.cumsum() - pdf.w
    assert list(got.seq) == list(pdf.seq)
    assert list(got.w_before) == list(pdf.w_before)


def test_running_max_previous_and_top_n(spark):
    df, pdf = sample(spark)
    got = running_max(df, ["src"], "k", "mark", "last_mark", span=8).toPandas().sort_values(["src", "k"])
    want = pdf.groupby("src").mark.transform(lambda s: s.cummax().ffill())
    assert [None if pd.isna(x) else int(x) for x in got.last_mark] == [None if pd.isna(x) else int(x) for x in want]
    prev = with_previous(df, ["src"], "k", ["w"], span=16).toPandas().sort_values(["src", "k"])
    assert [None if pd.isna(x) else int(x) for x in prev.prev_k] == \
        [None if pd.isna(x) else int(x) for x in pdf.groupby("src").k.shift(1)]
    top = top_n(df, ["src"], "k", 50, span=16).toPandas()
    for src, g in pdf.groupby("src"):
        mine = top[top.src == src].sort_values("rank")
        assert list(mine.k) == list(g.k.sort_values(ascending=False).head(50))
        assert list(mine["rank"]) == list(range(1, len(mine) + 1))
