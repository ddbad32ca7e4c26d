"""From raw documents to packed training sequences, one operator per stage.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last returns the place of every token piece in its sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.llm import language_id, phrase_dedup, queries, shingle_join
from chunkmill.session import materialize, ship_package
from chunkmill.sources.tables import load


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that can't have a language: null texts and texts without a letter.

    If no document to learn from names its language, all texts with a letter stay.
    """
    ship_package(spark)
    model = language_id.train(docs.where(~queries.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language_id.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, keep=("row",))
    return told.where(F.col("score") > 0).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    ship_package(spark)
    return shingle_join.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words that occur elsewhere too; drop documents with nothing left.

    Documents without such a passage keep their text as it is, line feeds included.
    """
    ship_package(spark)
    cut = phrase_dedup.remove_repeated(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), keep=("row",))
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(
        F.char_length("kept_text").cast("long"))}
    return cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))).select(
        *[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    ship_package(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("similarity join", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each one's result written and read again."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
