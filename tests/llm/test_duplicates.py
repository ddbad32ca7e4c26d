"""Similarity join and removal of repeated passages, against brute-force versions on small texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chunkmill.llm import phrase_dedup, recurrence, shingle_join, suffix_dedup
from chunkmill.llm.components import connected

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts(seed=3):
    """Invented texts with exact and near copies, shared passages, and odd cases."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Émile", "naïve", "漢字", "a\u00a0b", "x\u2028y"]
    sentence = lambda n: [rng.choice(words) for _ in range(n)]
    shared = sentence(60)
    texts = []
    for _ in range(25):
        base = sentence(rng.randint(3, 160))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
        if rng.random() < 0.4:
            at = rng.randrange(len(base))
            texts.append(" ".join(base[:at] + shared[rng.randint(0, 20):] + base[at:]))
    return texts + [None, "", " \n\t", "one", "ONE", "one two", "z " * 300, "same " * 3000, "No words repeat here at all ok"]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, text, "en") for i, text in enumerate(texts)] + [(2, texts[2], "en"), (5, "another text under a known id", "fr")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def groups_by_hand(rows):
    sets = []
    for _, text, _ in rows:
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and 100 * both >= 75 * (len(one) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (i, _, _) in zip(group, rows):
        least[g].append(i)
    return sorted((row[0], len(s), min(least[g])) for row, s, g in zip(rows, sets, group)), len(least)


def test_similar_groups_match_all_pairs(docs, rows):
    got = shingle_join.similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    expected, groups = groups_by_hand(rows)
    assert sorted(map(tuple, got)) == expected
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == groups


def test_regions_cut_in_parts_find_the_same_groups(docs, rows, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 150)
    got = shingle_join.similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == groups_by_hand(rows)[0]


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(map(tuple, connected(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def passages_by_hand(pieces, width):
    """Per sequence, which places a repeated run of ``width`` items covers."""
    count = Counter(tuple(p[i:i + width]) for p in pieces for i in range(len(p) - width + 1))
    out = []
    for p in pieces:
        gone = [False] * len(p)
        for i in range(len(p) - width + 1):
            if count[tuple(p[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append(gone)
    return out


@pytest.mark.parametrize("width", [8, 35])
def test_repeated_words_match_brute_force(docs, rows, width):
    got = phrase_dedup.remove_repeated(docs, width, keep=("doc_id", "n_words")).collect()
    words = [[w for w in SPACE.split(text or "") if w] for _, text, _ in rows]
    expected = [(row[0], len(w), sum(g), " ".join(x for x, drop in zip(w, g) if not drop))
                for row, w, g in zip(rows, words, passages_by_hand(words, width))]
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == sorted(expected)


@pytest.mark.parametrize("width, common", [(40, 256), (41, 3), (400, 256), (400, 4)])
def test_repeated_bytes_match_brute_force(docs, rows, width, common, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH_TUPLES", 50)
    monkeypatch.setattr(recurrence, "COMMON_QUESTIONS", common)
    got = suffix_dedup.remove_repeated(docs, width).collect()
    texts = [(text or "").encode() for _, text, _ in rows]
    expected = []
    for row, text, gone in zip(rows, texts, passages_by_hand(texts, width)):
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        expected.append((row[0], len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in got) == sorted(expected)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert shingle_join.similar_groups(none).count() == 0
    assert phrase_dedup.remove_repeated(none).count() == 0
    assert suffix_dedup.remove_repeated(none).count() == 0


def test_one_copy_of_a_phrase_locates_the_others():
    data = np.frombuffer(b"a b c d e x a b  c d e a b c d e a b c d e", dtype=np.uint8)
    starts, ends, first, _ = phrase_dedup._words(data, np.array([0, 26, len(data)]))
    # The third copy runs across the border between the two texts.
    assert phrase_dedup._locate(data, starts, ends, first, np.array([0])).tolist() == [0, 6, 16]
    assert phrase_dedup._locate(data, starts, ends, first, np.array([], dtype=np.int64)).tolist() == []
