"""The corpus jobs by name: each reads its table from a data folder and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.llm import byte_bpe, fingerprints, language_id, mixing, nearest, packing, page_text, phrase_dedup, shingle_join, suffix_dedup
from chunkmill.sources.tables import load

SEQUENCE_TOKENS = 2048


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """Whether a document is kept out of training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return nearest.neighbours(load(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters or more of their five-word shingles."""
    groups = shingle_join.similar_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    kept = phrase_dedup.remove_repeated(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    kept = suffix_dedup.remove_repeated(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs, model, keep=("doc_id", "held_out"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, likened to its half-edited copy and to the next document."""
    return fingerprints.compare_with_edited(load(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, by the containers that its host's pages agree on."""
    articles = page_text.extract(load(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.char_length("text").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = byte_bpe.encode(load(spark, data_dir, "documents"), ranks)
    digests = encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    decoded = byte_bpe.decode(digests, ranks, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's token pieces in training sequences of 2,048 tokens."""
    return pack_documents(load(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces; ids are reported by checksum."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read(), SEQUENCE_TOKENS)
    narrow = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(narrow, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each: sources weigh 3, 1, 2 in turn and share 150 % of all words."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    docs = load(spark, data_dir, "documents").select("doc_id", "source", words.alias("size"))
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5).drop("source", "spans")
