"""Token ids of whole texts by a word-level BPE tokenizer file, at corpus speed.

The tokenizer drops white space and never joins characters across it, so a text's ids are
its words' ids in a row. Words repeat, so the distinct words of many texts are tokenized once,
and Arrow puts the texts' ids together from theirs.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chunkmill.llm.kernels import text_slices

#: Pieces of a normalised word: contractions, letters, single digits, other symbols.
_PIECE = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
#: Words of characters whose normal form is known to be themselves or their lower case.
_PLAIN = "^[!-~¡-įĲ-ɏ]*$"
#: Separator controls: white space to Arrow but symbols to the tokenizer.
_SEPARATORS = "[\x1c-\x1f]"
#: Text tokenized at once: more would share more words, but take memory in proportion.
SLICE_BYTES = 4 << 20


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _joined(parts: pa.LargeBinaryArray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Consecutive values joined into one per pair of ``bounds``, on the same buffer."""
    ends = np.frombuffer(parts.buffers()[1] or bytes(8), np.int64)[parts.offset:parts.offset + len(parts) + 1]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1,
                                            [None, pa.py_buffer(ends[bounds].tobytes()), parts.buffers()[2] or pa.py_buffer(b"")])


def _bounds(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


class WordIds:
    """Ids of texts (little-endian unsigned 32-bit integers) by one tokenizer.

    Ids come from the tokenizer's own model. Words of plain Latin characters are
    normalised and cut here; any other word goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def whole(self, text: str) -> bytes:
        """Ids of ``text`` straight from the tokenizer."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _pieces(self, pieces: list[str]) -> pa.LargeBinaryArray:
        tokenize, spell = self.model.tokenize, self.letters.__getitem__
        ids, ends = array("I"), array("q", [0])
        for piece in pieces:
            ids.extend([token.id for token in tokenize(piece if piece.isascii() else "".join(map(spell, piece.encode())))])
            ends.append(len(ids))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [
            None, pa.py_buffer((np.array(ends, np.int64) * 4).tobytes()), pa.py_buffer(np.array(ids, "<u4").tobytes())])

    def _words(self, words: pa.Array) -> pa.Array:
        plain = pc.match_substring_regex(words, _PLAIN)
        lower = pc.utf8_lower(pc.if_else(plain, words, ""))
        letters = pc.utf8_is_alpha(lower)
        marked = pc.if_else(letters, lower, pc.replace_substring_regex(pc.if_else(letters, "", lower), _PIECE, r"\1 "))
        pieces = pc.split_pattern(marked, " ")
        named = pieces.flatten().dictionary_encode()
        ids = _joined(self._pieces(named.dictionary.to_pylist()).take(named.indices), _bounds(pieces))
        others = pa.array([self.whole(word) for word in words.filter(pc.invert(plain)).to_pylist()], pa.large_binary())
        plain = plain.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([ids, others]).take(pa.array(np.where(plain, np.arange(len(words)), len(words) - 1 + np.cumsum(~plain))))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every whole text of a column; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        return [ids for first, last, _, _ in text_slices(texts, SLICE_BYTES) for ids in self._slice(texts.slice(first, last - first))]

    def _slice(self, texts: pa.Array) -> list[bytes]:
        special = pc.or_(pc.match_substring(texts, "<|"), pc.match_substring_regex(texts, _SEPARATORS))
        words = pc.utf8_split_whitespace(pc.if_else(special, "", texts))
        named = words.flatten().dictionary_encode()
        ids = _joined(self._words(named.dictionary).take(named.indices), _bounds(words)).to_pylist()
        return [self.whole(text.as_py()) if other else one for text, other, one in zip(texts, special.to_pylist(), ids)]


_WORD_IDS: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The store for one tokenizer, built once per process."""
    key = hash(tokenizer_json)
    if key not in _WORD_IDS:
        _WORD_IDS[key] = WordIds(tokenizer_json)
    return _WORD_IDS[key]
