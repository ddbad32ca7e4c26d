"""Half-width / full-width conversion of Japanese text as built-in column expressions.

The character tables are derived from the Unicode database by rule, not listed:

* ASCII ``!``..``~`` (U+0021-U+007E) <-> U+FF01-U+FF5E, and space <-> U+3000;
* each half-width form U+FF61-U+FF9F <-> its compatibility decomposition;
* a half-width kana followed by the voiced (U+FF9E) or semi-voiced (U+FF9F) mark <->
  the single letter Unicode composes from them; lone marks widen to U+309B / U+309C.

Pairs are rewritten with ``replace`` and single characters with one ``translate``, so
the work stays in generated JVM code. Null stays null; converting twice equals once.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_FORMS = [chr(c) for c in range(0xFF61, 0xFFA0)]
VOICED_MARK, SEMI_VOICED_MARK = "ﾞ", "ﾟ"
COMBINING = {VOICED_MARK: "゙", SEMI_VOICED_MARK: "゚"}
SPACING = {VOICED_MARK: "゛", SEMI_VOICED_MARK: "゜"}


def _wide(ch: str) -> str:
    return unicodedata.normalize("NFKC", ch)


def _single_maps() -> tuple[dict[str, str], dict[str, str]]:
    to_full = {chr(c): chr(c + 0xFEE0) for c in range(0x21, 0x7F)}
    to_full[" "] = "　"
    for ch in HALF_FORMS:
        to_full[ch] = SPACING.get(ch, _wide(ch))
    to_half = {v: k for k, v in to_full.items()}
    for mark, comb in COMBINING.items():
        to_half[comb] = mark
    return to_full, to_half


def _voiced_pairs() -> dict[str, str]:
    """Half-width base + mark -> composed full-width letter, where Unicode composes one."""
    pairs = {}
    for base in HALF_FORMS:
        wide = _wide(base)
        if len(wide) != 1 or base in COMBINING:
            continue
        for mark, comb in COMBINING.items():
            composed = unicodedata.normalize("NFC", wide + comb)
            if len(composed) == 1:
                pairs[base + mark] = composed
    return pairs


TO_FULL, TO_HALF = _single_maps()
VOICED = _voiced_pairs()


def _translate(col: Column, table: dict[str, str]) -> Column:
    keys = "".join(table)
    return F.translate(col, keys, "".join(table[k] for k in keys))


def to_fullwidth(col: Column) -> Column:
    """Widen ASCII, space and half-width katakana and symbols; compose voiced kana."""
    for pair, letter in VOICED.items():
        col = F.replace(col, F.lit(pair), F.lit(letter))
    return _translate(col, TO_FULL)


def to_halfwidth(col: Column) -> Column:
    """Narrow full-width ASCII, ideographic space and katakana with half-width forms;
    voiced letters become base + mark."""
    for pair, letter in VOICED.items():
        col = F.replace(col, F.lit(letter), F.lit(pair))
    return _translate(col, TO_HALF)
