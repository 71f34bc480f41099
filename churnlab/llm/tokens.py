"""Token ids of texts, by a tokenizer file, encoding each distinct word of a batch once."""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 800_000
#: Marks that form one piece when they follow each other at the end of a word.
PUNCTUATION = "!#$%&()*+,-./:;<=>?@[]^_`{|}~"


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as its own character if printable, else as one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts word by word; right for byte-level tokenizers that mark word ends, lower the case,
    and whose tokens never span a space or line end.

    Stems made of letters go straight to the merges; every other word passes the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.stems: dict[str, bytes] = {}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """The ids of one word as unsigned little-endian 32-bit numbers."""
        bare = word.rstrip(PUNCTUATION)
        stem = bare.lower()
        ids = self.stems.get(stem)
        if ids is None:
            if stem.isascii() and stem.isalpha():
                key = stem
            elif bare.isalpha() and "Σ" not in bare and (stem := unicodedata.normalize("NFC", stem)).isalpha():
                key = stem.encode().decode("latin-1").translate(self.letters)
            else:
                return self._whole(word) if word else b""
            ids = np.array([t.id for t in self.model.tokenize(key)], "<u4").tobytes()
            self.stems[stem] = ids
        if len(bare) < len(word):
            tail = word[len(bare) :]
            if tail not in self.stems:
                self.stems[tail] = self._whole(tail)
            ids += self.stems[tail]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text begins in it; null counts as empty."""
        if len(self.stems) > CACHED_WORDS:
            self.stems.clear()
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        ids = pa.array(map(self.word, distinct.dictionary.to_pylist()), pa.large_binary())
        _, ends, data = ids.take(distinct.indices).buffers()
        ends = np.frombuffer(ends, np.int64) // 4
        bounds = words.offsets.to_numpy()
        return np.frombuffer(data, "<u4"), ends[bounds - bounds[0]]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept from task to task."""
    return WordTokenizer(path)
