"""Width conversion fixtures (half-width <-> full-width)."""

import pytest

from chunkmill.functions.width import to_fullwidth, to_halfwidth

PAIRS = [
    ("ABC 123 ｶﾀｶﾅ", "ＡＢＣ　１２３　カタカナ"),
    ("ｶﾞｷﾞﾊﾟｳﾞ", "ガギパヴ"),
    ("｢ｰ｣｡", "「ー」。"),
    ("ﾜﾞ", "ヷ"),
]
UNCHANGED = ["ひらがな漢字①", "㈱", "", None]


@pytest.fixture(scope="module")
def converted(spark):
    rows = [(h,) for h, _ in PAIRS] + [(f,) for _, f in PAIRS] + [(u,) for u in UNCHANGED] + [("ﾞ",), ("ヶヮ",)]
    df = spark.createDataFrame(rows, "text string")
    out = df.select("text", to_fullwidth(df.text).alias("full"), to_halfwidth(df.text).alias("half"),
                    to_fullwidth(to_fullwidth(df.text)).alias("full2"),
                    to_halfwidth(to_halfwidth(df.text)).alias("half2"))
    return {r.text: r for r in out.collect()}


def test_half_to_full(converted):
    for half, full in PAIRS:
        assert converted[half].full == full


def test_full_to_half(converted):
    for half, full in PAIRS:
        assert converted[full].half == half


def test_untouched_text(converted):
    for text in UNCHANGED:
        assert converted[text].full == text
        assert converted[text].half == text
    assert converted["ヶヮ"].half == "ヶヮ"


def test_lone_voiced_mark_widens_to_spacing_form(converted):
    assert converted["ﾞ"].full == "゛"


def test_converting_twice_equals_once(converted):
    for row in converted.values():
        assert row.full2 == row.full
        assert row.half2 == row.half
