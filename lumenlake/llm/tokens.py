"""Token ids of documents, from a tokenizer file, in bounded blocks of a partition."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lumenlake.llm.common import text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CACHED_WORDS = 600_000
BLOCK_TOKENS = 4_000_000
CLOSING = b".,;:!?*#%&$|"
#: Letters that stand for the bytes 0x7F to 0xA0 and 0xAD in byte-level vocabularies.
BYTE_LETTERS = {byte: 289 + i for i, byte in enumerate([*range(0x7F, 0xA1), 0xAD])}


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a tokenizer, ready to be sent to executors.

    ``path`` defaults to the word-level vocabulary in the folder that
    TOKENIZER_DIR names; only the process that plans the job needs the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of words as bytes (little-endian, 32 bits each), encoded when first seen.

    Only for tokenizers that drop white space, so that a text's ids are those
    of its words in turn.  Where a tokenizer also parts letters from punctuation
    and only lowers their case, words of Latin letters skip its slower steps.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.wordwise = self._encode("The end.\n of it") == b"".join(map(self._encode, ("The", "end.", "of", "it")))
        self.plain = self.wordwise and all(self._encode(p) == self._merge(p.lower()) for p in ("The", "ofthe", "zqxj", "Éàß"))
        self.plain = self.plain and self._encode("end.,") == self._merge("end") + self._encode(".,")

    def _encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _merge(self, word: str) -> bytes:
        return _packed([t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))])

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(CLOSING)
        text = letters.decode()
        if not (self.plain and text.isalpha() and max(text) < "\u0180" and "İ" not in text):
            ids = self._encode(word.decode())
        elif len(letters) < len(word):
            ids = self[letters] + self[word[len(letters):]]
        else:
            ids = self._merge(text.lower())
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.encode().split())) if self.wordwise else self._encode(text)


def token_blocks(batches: Iterator[pa.RecordBatch], definition: str, size: int = BLOCK_TOKENS) -> Iterator[list[tuple[int | None, bytes]]]:
    """Yield (doc_id, ids and the end-of-document id) in lists of about ``size`` tokens."""
    words, end = WordIds(definition), np.array([END_OF_DOCUMENT], "<u4").tobytes()
    block, total = [], 0
    for part, texts in text_slices(batches):
        for key, text in zip(part.column("doc_id").to_pylist(), texts):
            block.append((key, words.text(text) + end))
            total += len(block[-1][1]) // 4
            if total >= size:
                yield block
                block, total = [], 0
    if block:
        yield block

