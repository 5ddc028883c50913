"""Words of whole texts and their 64-bit hashes, for tasks that read texts as UTF-8 bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return, which is how `bytes.split()` cuts.
"""

from __future__ import annotations

import numpy as np
import xxhash

MAX_CACHED_WORDS = 200_000


class WordCodes(dict):
    """A number per word, worked out at its first use; emptied when full, so memory is bounded."""

    def __init__(self, code_of):
        super().__init__()
        self.code_of = code_of

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        code = self[word] = self.code_of(word)
        return code

    def codes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


HASHES = WordCodes(word_hash)
