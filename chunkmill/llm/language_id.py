"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are folded to lower-case letters with one space for anything else. Every run of one
to three folded characters is a feature, hashed to a fixed number of buckets. Training
counts features per language in Spark; the matrix of log probabilities has a fixed size
(buckets times languages) and is broadcast, and whole texts are scored in flat numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from chunkmill.llm.rowwise import with_computed

BUCKET_BITS = 15
ORDERS = (1, 2, 3)
SLICE_CHARS = 1 << 18
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages in name order, log priors, and log probabilities by language and bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@cache
def _folding() -> np.ndarray:
    """Per code point: its lower-case letter, or 0 for anything that isn't a letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Folded characters of runs of texts, a 0 after each text, and where each text starts."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield _fold(run)
            run, size = [], 0
    if run:
        yield _fold(run)


def _fold(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("\0".join([*run, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.cumsum([0, *[len(text) + 1 for text in run[:-1]]])
    return _folding()[codes], starts


def _features(folded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order: the bucket of the n-gram that ends at each character, and whether it counts.

    An n-gram counts if its last character is a letter; characters before the first are spaces.
    """
    letters = folded != 0
    combined = np.zeros(len(folded), dtype=np.uint32)
    for order in ORDERS:
        shifted = folded if order == 1 else np.concatenate([np.zeros(order - 1, np.uint32), folded[:1 - order]])
        combined = combined * np.uint32(0x9E3779B1) + shifted + np.uint32(order)
        buckets = (combined * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)
        yield buckets, letters


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on every row of ``labelled`` with a text and a language.

    Counts are summed in Spark; the driver gets one row per language and used bucket. With
    no such row the model knows no language and predicts ``und``.
    """
    buckets = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), dtype=object)
            for language in set(languages):
                texts = batch.column(0).filter(pa.array(languages == language))
                sums = totals.setdefault(language, np.zeros(buckets, dtype=np.int64))
                documents[language] = documents.get(language, 0) + len(texts)
                for folded, _ in _slices(texts):
                    for found, counted in _features(folded):
                        sums += np.bincount(found[counted], minlength=buckets)
        for language, sums in totals.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([language] * (len(used) + 1), pa.string()),
                "bucket": pa.array([*used.tolist(), -1], pa.int32()),
                "n": pa.array([*sums[used].tolist(), documents[language]], pa.int64())})

    rows = (labelled.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names, at, n = rows["lang"].to_pylist(), rows["bucket"].to_numpy(), rows["n"].to_numpy()
    languages = sorted(set(names))
    counts = np.zeros((len(languages), buckets + 1))
    counts[np.searchsorted(languages, names) if languages else [], at] = n
    features = counts[:, :buckets] + 1.0
    documents = counts[:, buckets]
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)),
                         np.log(features / features.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus lang_pred and score for every row, from its whole text.

    ``score`` is the predicted language's probability under the model; ties go to the first
    language by name. A null text or one without letters gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(texts: pa.Array) -> list[list]:
        known = shared.value
        predicted: list[str] = []
        scores: list[float] = []
        for folded, starts in _slices(texts):
            totals = np.repeat(known.priors[:, None], len(starts), axis=1)
            for buckets, counted in _features(folded):
                for row, weights in enumerate(known.weights):
                    totals[row] += np.add.reduceat(weights[buckets] * counted, starts)
            lettered = np.add.reduceat(folded != 0, starts, dtype=np.int64) > 0
            if not len(known.languages):
                lettered[:] = False
                totals = np.zeros((1, len(starts)))
            best = totals.argmax(axis=0)
            share = 1.0 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
            predicted += [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            scores += np.where(lettered, share, 0.0).tolist()
        return [predicted, scores]

    return with_computed(docs, text_col, [("lang_pred", StringType(), pa.string()),
                                          ("score", DoubleType(), pa.float64())], kernel, keep)
