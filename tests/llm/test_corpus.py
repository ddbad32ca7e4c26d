"""Languages, tokens, packing, neighbours, fingerprints, page text and fixity on small made-up rows."""

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chunkmill.llm import byte_bpe, fingerprints, fixity, language_id, nearest, packing, page_text, word_tokens

ODD = [None, "", " ", "a", "!!! 123", "Über  ÇA\tva", "İI Σς ǅ", "e\u0301", "a\x1cb", "<|endoftext|> x", "don't WE'LL", "x" * 3000,
       "ab " * 40_000, "漢字かな 한글", "😀👍🏽", "\u0085\u00a0 \u200b", "½²Ⅷ٣"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)], "doc_id long, text string, score int")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_round_trips(odd):
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(odd, ranks)
    decoded = {r["doc_id"]: bytes(r["decoded"]) for r in byte_bpe.decode(encoded, ranks).collect()}
    encoder = byte_bpe.codec(ranks)[0]
    assert isinstance(encoder, tiktoken.Encoding)
    for row in encoded.collect():
        text = ODD[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == encoder.encode_ordinary(text)
        assert decoded[row["doc_id"]] == text.encode()
        assert byte_bpe.encode_text(text, encoder, size=5) == bytes(row["token_ids"])


def test_word_ids_equal_the_library():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    ids, library = word_tokens.word_ids(source), Tokenizer.from_str(source)
    rng = random.Random(5)
    letters = "abAB 'sS tTre12½²ªºµßÿŸĲŉſǅΣσςЙ\u0301İı\u0307ǰ \u0085\u200b\x1c\t\n<|>#.,!-_€漢カﾞ한😀"
    spaces = [f"a{chr(c)}b" for c in [*range(0x3000), 0x3000, 0xFEFF] if c]
    texts = ODD + spaces + ["".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(5000)]
    found = ids.encode(pa.array(["cut off", *texts]).slice(1))
    for text, one in zip(texts, found, strict=True):
        assert np.frombuffer(one, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, ascii(text)
    assert ids.encode(pa.array([], pa.string())) == []


def test_tokens_are_handed_on_in_slices_of_bounded_text(spark, monkeypatch):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    texts = [None, "", "w" * 5000, *[f"word {i} " * 20 for i in range(200)], None]
    held = []

    def run_here(df, function, schema):
        held.extend(function(iter([pa.record_batch({"doc_id": range(len(texts)), "text": pa.array(texts)})])))
        return df.select("doc_id", F.array(F.lit(b"")).alias("_pieces"))

    docs = spark.createDataFrame([(0, "a")], "doc_id long, text string")
    monkeypatch.setattr(packing, "SLICE_BYTES", 2000)
    monkeypatch.setattr(type(docs), "mapInArrow", run_here)
    packing.token_pieces(docs, source)
    assert [i for batch in held for i in batch["doc_id"].to_pylist()] == list(range(len(texts)))
    assert all(len(batch) == 1 or sum(len(texts[i] or "") for i in batch["doc_id"].to_pylist()) <= 2000 for batch in held)
    whole = word_tokens.word_ids(source).encode(pa.array(texts))
    assert [b"".join(one) for batch in held for one in batch["_pieces"].to_pylist()] == [one + bytes(4) for one in whole]


def test_packing_places_every_piece_once(spark, odd):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(odd.union(odd), file.read(), 64)
    packed = packing.pack(pieces, 64, group_pieces=200)
    rows = packed.collect()
    assert len(rows) == pieces.count() and {r["length"] for r in rows} <= set(range(1, 65))
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= 64
    assert packing.sequences(packed).agg(F.sum(F.octet_length("token_ids"))).first()[0] == 4 * sum(r["length"] for r in rows)
    assert packing.pack(pieces.limit(0), 64).count() == 0


@pytest.mark.parametrize("lengths,least", [([51] * 10, 10), ([50] * 10, 5), ([34] * 9, 5), ([60, 60, 40, 40], 2), ([], 0), ([100], 1)])
def test_lower_bound_and_best_fit_agree(lengths, least):
    assert packing.least_bins(np.array(lengths, dtype=np.int64), 100) == least
    if lengths:
        assert len(packing.best_fit(np.array(lengths), 100)[2]) == least


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["что", "это", "да"]}
    made = [(lang, " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))) for lang, parts in sounds.items() for _ in range(20)]
    docs = spark.createDataFrame(made + [("aa", None), (None, "kalomi")], "lang string, text string")
    model = language_id.train(docs)
    told = language_id.identify(docs, model, keep=("lang",)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in told[:-2]) and [r["lang_pred"] for r in told[-2:]] == ["und", "aa"]
    nothing = language_id.identify(docs, language_id.train(docs.limit(0)), keep=("lang",)).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}
    unlettered = spark.createDataFrame([("12 !?",), ("",)], "text string")
    assert {r["lang_pred"] for r in language_id.identify(unlettered, model, keep=()).collect()} == {"und"}


def vectors(rng, n):
    rows = [(i, rng.normal(size=12).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(60)]
    return rows


def brute_neighbours(rows, k):
    matrix = np.array([v for _, v in rows], dtype=np.float64)
    ids = np.array([i for i, _ in rows])
    for at in np.flatnonzero(ids % 20 == 0):
        scores = np.round(matrix @ matrix[at], 9)
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:k]
        yield int(ids[at]), ids[order].tolist()


def test_neighbours_are_exact_in_a_small_table(spark):
    rows = vectors(np.random.default_rng(2), 300)
    odd_ones = [(900, None), (920, [0.0] * 12), (940, [float("nan")] * 12), (960, [1.0, None] * 6), (980, [1.0]), (None, rows[1][1])]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows + odd_ones], "vec_id long, embedding array<float>, score double")
    got = {}
    for row in nearest.neighbours(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    assert got == dict(brute_neighbours(rows, 20))
    assert nearest.neighbours(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_neighbours_recall_in_a_split_forest(spark):
    rows = vectors(np.random.default_rng(4), 4000)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.neighbours(table, F.col("id") % 20 == 0, leaf=100, visit=48).groupBy("query_id").agg(F.collect_set("vec_id")).collect()
    found = {q: set(near) for q, near in found}
    expected = dict(brute_neighbours(rows, 20))
    assert sum(len(found[q] & set(near)) for q, near in expected.items()) >= 0.9 * 20 * len(expected)


def test_fingerprints_follow_content(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)) for _ in range(4)]
    rows = [(9, texts[0]), (7, texts[0]), (5, texts[1]), (3, None), (1, texts[2] + texts[3])]
    got = fingerprints.compare_with_edited(spark.createDataFrame(rows, "doc_id long, text string")).orderBy(F.desc("doc_id")).collect()
    plain = [text or "" for _, text in rows]
    for at, row in enumerate(got):
        half = len(plain[at]) // 2
        edited = plain[at][:len(plain[at]) - half] + plain[(at + 1) % len(rows)][:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and row["n_chars"] == len(plain[at])
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[0]["near_next"] == 1.0
    assert got[1]["near_next"] < 0.1 and 0.3 < got[1]["near_edited"] < 0.8
    shifted = fingerprints.fingerprints([texts[0], "zz" + texts[0]])
    assert fingerprints.likeness(shifted[:1], shifted[1:])[0] > 0.9


PAGE = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='ad'>Buy</div><div id=c class='post-{n} body'><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four &eacute;"
        "<form>Name</form><div class=comments>Nice!</div></div><footer>&copy;</footer>")


def test_page_text(spark):
    rows = [(i, "http://Host.example/x", PAGE.replace("{n}", str(i)), "t") for i in range(5)]
    rows += [(10, None, None, "t"), (11, "http://b.example", "", "t"), (12, "x", "plain text", "t"), (13, "x", "<p>cut <b", "t")]
    got = dict(map(tuple, page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string"),
                                            ).select("page_id", "text").collect()))
    assert got == {i: "A & B\none two three\nfour é" for i in range(5)} | {10: "", 11: "", 12: "plain text", 13: "cut"}


@pytest.mark.parametrize("body,expected", [
    ("<article><p>Few words.</p><ul><li>a long list item of many words</li><li>another long item of the list</li></ul></article>",
     "Few words.\na long list item of many words\nanother long item of the list"),
    ("<div class=page><h1>Title</h1><div class=text><p>A body of text that is far longer than its title</p></div></div>",
     "Title\nA body of text that is far longer than its title"),
    ("<div class='content has-sidebar'><p>Main words here.</p><div class=sidebar>Beside</div></div>", "Main words here."),
    ("<div id=site-logo><h1>Site</h1></div><article><header><h1>Title</h1></header><section class=lead>Lead.</section>"
     "<section class=rest>The rest of the article, which is much longer than the lead.</section></article>",
     "Title\nLead.\nThe rest of the article, which is much longer than the lead."),
])
def test_articles_stay_whole_in_other_layouts(body, expected):
    blocks = page_text.page_blocks(f"<html><body class='comments-open no-sidebar'><nav>Menu</nav>{body}</body></html>")
    assert page_text.text_under(blocks, []) == expected


def test_fixity_audit_finds_each_difference(spark, monkeypatch):
    monkeypatch.setattr(fixity, "LEAF_BYTES", 64)
    rows = [(f"f{i % 3}", 10 * i, bytes([i % 251]) * 10) for i in range(3000)] + [("null", 0, None)]
    copy = [(f, o, b"changed" if i == 77 else c) for i, (f, o, c) in enumerate(rows) if i != 1500] + [("new", 0, b"x")]
    tables = [spark.createDataFrame(r, "file string, offset long, content binary") for r in (rows, copy)]
    assert sorted((r["file"], r["offset"], r["damage"]) for r in fixity.audit(*tables).collect()) == [
        ("f0", 15000, "missing"), ("f2", 770, "changed"), ("new", 0, "extra")]
    assert fixity.audit(tables[0], tables[0]).count() == 0 and fixity.audit(tables[0].limit(0), tables[0].limit(0)).count() == 0


@pytest.mark.parametrize("opening", ["<div class='post social-media'>", "<article id='search-engines-explained'>", "<div class='has-sidebar'>"])
def test_single_words_of_a_name_do_not_drop_an_article(opening):
    tag = opening[1:].split()[0]
    body = f"{opening}<h1>Notice</h1><section id='notice-period'><p>Some made-up text of some length.</p></section><p>More of it.</p></{tag}>"
    beside = "".join(f"<div class='{name}'>Beside</div>" for name in ("related-posts", "ad-slot-12", "cookie-banner", "sidebar left", "share-buttons"))
    blocks = page_text.page_blocks(f"<body>{beside}{body}</body>")
    assert page_text.text_under(blocks, []) == "Notice\nSome made-up text of some length.\nMore of it."


def test_containers_differ_in_any_class():
    text = "Some made-up text of some length. " * 5
    page = f"<body><div class='a b c d'><p>{text}</p></div><div class='a b c e'><p>Beside</p></div></body>"
    assert page_text.text_under(page_text.page_blocks(page), []) == text.strip()


def test_deep_nesting_takes_time_in_proportion():
    page = "<div class='x y'>" * 60_000 + "deep" + "</div>" * 30_000 + "<p>less deep"
    started = time.process_time()
    blocks = page_text.page_blocks(page)
    assert page_text.text_under(blocks, []) == "deep\nless deep" and time.process_time() - started < 20
