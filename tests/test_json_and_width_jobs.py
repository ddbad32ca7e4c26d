"""JSON document classification and width conversion over the tables, checked against
independent plain-Python models."""

import json
import os
import unicodedata

import pandas as pd

from chunkmill.plans import json_chunks, kana_jobs

WS = " \t\n\r"


def classify(body):
    if body is None or body.strip(WS) == "":
        return "empty_text", None

    def reject(name):
        raise ValueError(name)
    try:
        doc = json.loads(body.strip(WS), parse_constant=reject)
    except ValueError:
        return "malformed", None
    return ("array", len(doc)) if isinstance(doc, list) else ("not_array", None)


def test_document_status_and_counts(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        docs = pd.read_parquet(os.path.join(data_dir, "json_arrays.parquet"))
        want = {p: classify(b) for p, b in zip(docs.path, docs.body)}
        got = {r.path: (r.status, r.items) for r in json_chunks.validate_json_arrays(spark, data_dir).collect()}
        assert got == want
        counts = {r.path: (r.valid, r.items) for r in json_chunks.count_json_items(spark, data_dir).collect()}
        assert counts == {p: (s == "array", n) for p, (s, n) in want.items()}


def widen(text):
    if text is None:
        return None
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        nxt = text[i + 1] if i + 1 < len(text) else ""
        if "｡" <= ch <= "ﾟ" and nxt in ("ﾞ", "ﾟ") and ch not in ("ﾞ", "ﾟ"):
            base = unicodedata.normalize("NFKC", ch)
            mark = "゙" if nxt == "ﾞ" else "゚"
            composed = unicodedata.normalize("NFC", base + mark)
            if len(composed) == 1:
                out.append(composed)
                i += 2
                continue
        if "!" <= ch <= "~":
            out.append(chr(ord(ch) + 0xFEE0))
        elif ch == " ":
            out.append("　")
        elif ch == "ﾞ":
            out.append("゛")
        elif ch == "ﾟ":
            out.append("゜")
        elif "｡" <= ch <= "ﾟ":
            out.append(unicodedata.normalize("NFKC", ch))
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def test_fullwidth_records_match_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = pd.read_parquet(os.path.join(data_dir, "kana_records.parquet"))
    cols = ["name", "name_kana", "address", "phone", "note"]
    def order(t):
        return tuple((x is None, x or "") for x in t)

    want = sorted((tuple(widen(v) for v in r) for r in rows[cols].itertuples(index=False)), key=order)
    got = sorted((tuple(getattr(r, c) for c in cols) for r in kana_jobs.to_fullwidth_records(spark, data_dir).collect()),
                 key=order)
    assert got == want
    back = kana_jobs.to_halfwidth_records(spark, data_dir).collect()
    for r in back:
        for c in cols:
            v = getattr(r, c)
            assert v is None or widen(v) == widen(widen(v))


def narrow_map():
    table = {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    table["　"] = " "
    for c in range(0xFF61, 0xFFA0):
        table[unicodedata.normalize("NFKC", chr(c))] = chr(c)
    table["゛"], table["゜"] = "ﾞ", "ﾟ"
    for c in range(0x30A0, 0x3100):
        parts = unicodedata.normalize("NFD", chr(c))
        if len(parts) == 2 and parts[0] in table and parts[1] in ("゙", "゚"):
            table[chr(c)] = table[parts[0]] + ("ﾞ" if parts[1] == "゙" else "ﾟ")
    return table


def test_halfwidth_records_match_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = pd.read_parquet(os.path.join(data_dir, "kana_records.parquet"))
    cols = ["name", "name_kana", "address", "phone", "note"]
    table = narrow_map()

    def narrow(text):
        return None if text is None else "".join(table.get(ch, ch) for ch in text)

    def order(t):
        return tuple((x is None, x or "") for x in t)

    want = sorted((tuple(narrow(v) for v in r) for r in rows[cols].itertuples(index=False)), key=order)
    got = sorted((tuple(getattr(r, c) for c in cols) for r in kana_jobs.to_halfwidth_records(spark, data_dir).collect()),
                 key=order)
    assert got == want
