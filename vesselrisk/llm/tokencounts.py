"""Token counts of whole texts, most of them without merging.

Vocabulary strings that the tokenizer leaves whole are proved once, by encoding each of them alone. A
text's pre-tokens that are among them count one; only the others are merged. The counts of
space-separated words are kept per worker, so each distinct word is split and merged once.

Made for BPE files whose pre-tokens hold no white space and end in a word-end mark.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from vesselrisk.llm.bytepairs import LAST_COMMON, byte_alphabet

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
MAX_CACHED_WORDS = 500_000

#: str.split() cuts at these, the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


@cache
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _length(path: str, text: str) -> int:
    return len(_library(path).encode(text, add_special_tokens=False).ids)


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings, as they read in a text, that the tokenizer encodes alone as one token."""
    letters, found = byte_alphabet(), set()
    for token in _library(path).get_vocab(with_added_tokens=False):
        if token.endswith(WORD_END):
            try:
                word = bytes(letters[c] for c in token.removesuffix(WORD_END)).decode()
            except (KeyError, UnicodeDecodeError):  # part of a character
                continue
            if regex.fullmatch(PRE_TOKEN, word) and _length(path, word) == 1:
                found.add(word)
    return frozenset(found)


class WordLengths(dict):
    """Word -> number of its tokens."""

    def __init__(self, path: str, whole: frozenset[str]):
        super().__init__()
        self.path, self.whole = path, whole
        self.special = [t.content for t in _library(path).get_added_tokens_decoder().values()]
        self.pre_tokens = regex.compile(PRE_TOKEN)
        self.merge = _library(path).model.tokenize
        self.letters = {byte: letter for letter, byte in byte_alphabet().items()}

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if max(word) > LAST_COMMON or any(s in word for s in self.special):
            n = _length(self.path, word)
        else:
            n = sum(1 if t in self.whole else len(self.merge(t.encode().decode("latin-1").translate(self.letters)))
                    for t in self.pre_tokens.findall(word.lower()))
        self[word] = n
        return n

    def count(self, text: str) -> int:
        if _SEPARATORS.search(text):
            return _length(self.path, text)
        return sum(map(self.__getitem__, text.split()))


_LENGTHS: dict[str, WordLengths] = {}


def token_count(docs: DataFrame, tokenizer: str, text: str = "text") -> Column:
    """Tokens of each whole text of `docs` under the file `tokenizer`, without added special tokens; null has none."""
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))  # at most the vocabulary

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        lengths = _LENGTHS.get(tokenizer) or _LENGTHS.setdefault(tokenizer, WordLengths(tokenizer, whole.value))
        return pa.array(np.fromiter((lengths.count(t or "") for t in texts.to_pylist()), np.int64, len(texts)))

    return count(docs[text])
