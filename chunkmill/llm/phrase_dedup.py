"""Remove passages of many words that occur more than once in a corpus.

Every passage of ``width`` words holds a short phrase chosen by its content alone. Spark
confirms which of these phrases recur. Each shard of a bucket of documents compiles its
recurring phrases, one copy of each, into an Aho-Corasick automaton and streams its texts
through it, which locates all occurrences. Only passages around these places are counted
over the whole corpus, and only there are the words of repeated passages removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chunkmill.llm.kernels import byte_codes, span_hashes, text_slices, word_spans
from chunkmill.llm.recurrence import (QUESTION, anchors, answers, ask_while_reading, bucketed, covered, member,
                                      questions, recurring, window_starts)

PHRASE_WORDS = 5


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    return starts, ends, first, span_hashes(byte_codes(data), starts, ends)


def _phrases(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the phrases that stand for all passages, and the phrases' hashes."""
    begins = window_starts(first, width)
    if not len(begins):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    at = np.arange(len(words) - PHRASE_WORDS + 1)
    grams = span_hashes(words, at, at + PHRASE_WORDS)
    chosen = np.unique(anchors(grams, width - PHRASE_WORDS + 1, begins))
    return chosen, grams[chosen]


def _near_phrases(data: np.ndarray, offsets: np.ndarray, width: int, confirmed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of all words, first words of the texts, starts of the passages that hold a
    recurring phrase, and these passages' hashes."""
    starts, ends, first, words = _words(data, offsets)
    at, hashes = _phrases(words, first, width)
    known = member(hashes, confirmed)
    _, one_each = np.unique(hashes[known], return_index=True)
    located = _locate(data, starts, ends, first, at[known][one_each])
    begins = window_starts(first, width)
    near = covered(len(words) + width, np.unique(located) + PHRASE_WORDS, width - PHRASE_WORDS + 1)
    begins = begins[near[begins + width]]
    return starts, ends, first, begins, span_hashes(words, begins, begins + width)


def _locate(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
            phrases: np.ndarray) -> np.ndarray:
    """First words of all occurrences, in these texts, of the phrases that begin at ``phrases``.

    The automaton reads the words with one space between them and a line feed between texts.
    """
    lengths = ends - starts
    spaced = np.cumsum(lengths + 1) - lengths  # where each word begins after a leading space
    flat = np.full(int(lengths.sum()) + len(lengths) + 1, 0x20, dtype=np.uint8)
    source = np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    flat[np.arange(len(source)) + np.repeat(spaced - (np.cumsum(lengths) - lengths), lengths)] = data[source]
    text = flat.tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton()
    for begin, end in zip((spaced[phrases] - 1).tolist(),
                          (spaced[phrases + PHRASE_WORDS - 1] + lengths[phrases + PHRASE_WORDS - 1] + 1).tolist()):
        automaton.add_word(text[begin:end], end - begin)
    if not len(automaton):
        return np.empty(0, dtype=np.int64)
    automaton.make_automaton()
    found = np.fromiter((end - size + 2 for end, size in automaton.iter(text)), dtype=np.int64)
    at = np.searchsorted(spaced, found)
    text_of = np.searchsorted(first, np.arange(len(starts) + 1), side="right")
    return at[text_of[at] == text_of[at + PHRASE_WORDS - 1]]


def remove_repeated(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus n_words, n_removed and ``kept_text``, one row per row of ``docs``.

    Words are runs of bytes other than ASCII white space. A word is removed if any run of
    ``width`` words that covers it also starts anywhere else, in the same document or
    another; runs are judged on the texts as given. Kept words are joined by one space. A
    null or empty text has no words and an empty ``kept_text``. Kept columns named like an
    output are replaced.
    """
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    kept = [c for c in dict.fromkeys(keep) if c not in [f.name for f in added]]
    rows, shards = bucketed(docs.select(F.struct(*kept).alias("row"), F.col(id_col).alias("_id"),
                                         F.col(text_col).alias("text")), "_id", "text")
    rows = rows.drop("_id")

    def phrase_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(texts):
            _, _, first, words = _words(data, offsets)
            at, hashes = _phrases(words, first, width)
            yield from np.split(hashes, np.searchsorted(at, first[1:-1]))

    def passages(table: pa.Table, known: pa.Table) -> pa.Table:
        """Ask about every passage that holds a recurring phrase."""
        confirmed, out = answers(known), []
        for _, _, data, offsets in text_slices(table["text"]):
            out.append(_near_phrases(data, offsets, width, confirmed)[-1])
        return questions(table["bucket"][0].as_py() if len(table) else 0,
                         np.concatenate(out) if out else np.empty(0, np.uint64), shards)

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        confirmed, repeated = (answers(known.filter(pc.equal(known["passages"], kind))) for kind in (False, True))
        n_words, n_removed, texts = [], [], []
        for _, _, data, offsets in text_slices(table["text"]):
            starts, ends, first, begins, hashes = _near_phrases(data, offsets, width, confirmed)
            gone = covered(len(starts), begins[member(hashes, repeated)], width)
            left = np.flatnonzero(~gone)
            lengths = ends[left] - starts[left] + 1
            total = int(lengths.sum())
            at = np.cumsum(lengths) - lengths
            flat = np.append(data, np.uint8(0x20))[np.arange(total) + np.repeat(starts[left] - at, lengths)]
            flat[at + lengths - 1] = 0x20
            edges = np.append(at, total)[np.searchsorted(left, first)]
            joined = flat.tobytes()
            texts += [joined[a:max(a, b - 1)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            n_words.append(np.diff(first))
            n_removed.append(np.diff(first) - np.diff(np.searchsorted(left, first)))
        none = [np.empty(0, dtype=np.int64)]
        return pa.table({"row": table["row"], "n_words": np.concatenate(n_words or none),
                         "n_removed": np.concatenate(n_removed or none),
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    phrases = recurring(ask_while_reading(rows, "text", shards, phrase_hashes))
    repeated = recurring(rows.groupBy("bucket").cogroup(phrases.groupBy("bucket")).applyInArrow(passages, QUESTION))
    schema = StructType([StructField("row", rows.schema["row"].dataType), *added])
    both = phrases.withColumn("passages", F.lit(False)).unionByName(repeated.withColumn("passages", F.lit(True)))
    return (rows.groupBy("bucket").cogroup(both.groupBy("bucket")).applyInArrow(remove, schema)
            .select("row.*", "n_words", "n_removed", "kept_text"))
