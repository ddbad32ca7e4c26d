"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded with tiktoken under a given split pattern. A long text is first cut at
places where no match of the pattern can cross (between a visible character and white
space), so memory stays bounded by one section while the ids stay those of the whole text.
Decoding joins the raw bytes of the ids, so ids that split a character still round-trip.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from chunkmill.llm.rowwise import with_computed

#: Split pattern of the 50k rank files: contractions, letters, digits, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTION_CHARS = 1 << 16
_SAFE_CUT = re.compile(r"(?<=\S)(?=\s)")
_CODECS: dict[int, tuple[tiktoken.Encoding, list[bytes]]] = {}


def read_ranks(path: str) -> bytes:
    """The rank file's bytes (base64 token and rank per line); under a megabyte for 50k tokens."""
    with open(path, "rb") as file:
        return file.read()


def codec(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder and the table from id to bytes, built once per process."""
    key = hash((ranks, pattern))
    if key not in _CODECS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        by_id = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            by_id[rank] = token
        _CODECS[key] = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}), by_id)
    return _CODECS[key]


def sections(text: str, size: int = SECTION_CHARS) -> Iterator[str]:
    """Cut ``text`` into sections of at least ``size`` characters at safe places only."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, encoder: tiktoken.Encoding, size: int = SECTION_CHARS) -> bytes:
    """Ids of ``text`` as little-endian unsigned 32-bit integers."""
    return b"".join(np.asarray(encoder.encode_to_numpy(part, disallowed_special=()), dtype="<u4").tobytes()
                    for part in sections(text, size))


def encode(df: DataFrame, ranks: bytes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
           ids_col: str = "token_ids") -> DataFrame:
    """``keep`` plus ``ids_col``: each text's ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty value). Special-token strings are ordinary text.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def kernel(texts: pa.Array) -> list[list[bytes]]:
        encoder, _ = codec(shared.value)
        return [[encode_text(text.as_py() or "", encoder) for text in texts]]

    return with_computed(df, text_col, [(ids_col, BinaryType(), pa.binary())], kernel, keep)


def decode(df: DataFrame, ranks: bytes, ids_col: str = "token_ids", keep: tuple[str, ...] = ("doc_id",),
           bytes_col: str = "decoded") -> DataFrame:
    """``keep`` plus ``bytes_col``: the raw bytes that the ids in ``ids_col`` stand for (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def kernel(values: pa.Array) -> list[list[bytes]]:
        _, by_id = codec(shared.value)
        return [[b"".join(map(by_id.__getitem__, np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist()))
                 for ids in values]]

    return with_computed(df, ids_col, [(bytes_col, BinaryType(), pa.binary())], kernel, keep)
