"""Token ids of whole texts under a byte-level BPE tokenizer file, at a speed that suits a corpus.

Such a tokenizer never merges across the space before a word, so a text's ids are those of its
space-separated pieces in a row. Each distinct piece is encoded once per worker and then looked up.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_CACHED_PIECES = 400_000
#: Letters up to here are classed alike by every version of Unicode that the libraries carry.
LAST_COMMON = "ɏ"

_BEFORE_WORD = re.compile(r" (?=\S)")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves; the other bytes, in order, are written as the
    characters from 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class ByteBpe(dict):
    """Piece without its leading space -> packed ids of the piece with it; None if it can't stand alone."""

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        letters = byte_alphabet()
        ranks = {bytes(letters[c] for c in token): k for token, k in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, piece: str) -> bytes:
        if piece.isascii() or max(piece) <= LAST_COMMON:
            return _packed(self.fast.encode_ordinary(piece))
        return _packed(self.library.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        ids = self[piece] = self.encode(" " + piece) if piece and not piece[0].isspace() else None
        return ids

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text, without added special tokens."""
        if any(s in text for s in self.special):
            return _packed(self.library.encode(text, add_special_tokens=False).ids)
        first, *pieces = text.split(" ")
        found = list(map(self.__getitem__, pieces))
        if None in found:  # several spaces in a row: cut only before words
            first, *pieces = _BEFORE_WORD.split(text)
            found = [self[p] for p in pieces]
        return self.encode(first) + b"".join(found)


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once per worker."""
    return ByteBpe(path)
