"""SentencePiece encoding by sampling, and lossless decoding.

All ways to cut a text into vocabulary pieces form a lattice. Filtering forward sums the probability of
all ways to reach each position; sampling backward then draws one way from the exact distribution. Draws are
numbers hashed from the row's key, so a row gets the same pieces in every run and on every machine.

No piece continues over a space, so the lattice falls apart into space-separated words. The distinct
words of a group of texts are filtered side by side, and then all of its words are sampled side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Bytes of text that are segmented together, unless a single text is longer.
TOGETHER = 1_000_000

_FACTOR = np.uint64(0xD1342543DE82EF95)
_TABLE_BITS = np.uint64(22)


class Vocabulary:
    """Pieces of a SentencePiece file by the hash of their characters.

    A merge-based model scores a piece by its negative rank, not by a probability; by Zipf's law its
    probability is taken as one over the rank. Pieces of several spaces are left out.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.reads, self.of_byte = [], np.zeros(256, np.int32)
        known = []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.of_byte[int(piece[1:-1], 16)] = k
                self.reads.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(k) or model.is_unknown(k):
                self.reads.append(b"")
            else:
                self.reads.append(piece.replace(SPACE, " ").encode())
                if SPACE not in piece[1:]:
                    known.append((self._hash(piece.replace(SPACE, " ")), k, -np.log1p(-model.get_score(k)), piece))
        known.sort()
        self.hashes = np.array([h for h, *_ in known], np.uint64)
        self.ids = np.array([k for _, k, *_ in known], np.int32)
        self.weights = np.array([w for *_, w, _ in known])
        self.rarest = -np.log(len(known) + 1)
        self.is_piece, self.goes_on = np.zeros((2, 1 << int(_TABLE_BITS)), bool)
        self.is_piece[self.hashes >> (np.uint64(64) - _TABLE_BITS)] = True
        begun = {piece[:n].replace(SPACE, " ") for *_, piece in known for n in range(1, len(piece))}
        self.goes_on[np.array([self._hash(b) for b in begun], np.uint64) >> (np.uint64(64) - _TABLE_BITS)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(_FACTOR) + ord(c) * int(_FACTOR)) % 2**64
        return h


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per worker."""
    return Vocabulary(path)


class Lattice:
    """The ways to cut each of `words` into pieces, filtered forward.

    Every character of the words in a row is a position. The ways into a position are neighbours: `upto`
    is the position plus the summed share of its ways so far, `back` the position before the piece
    (-1 at a word's start), `piece` its id, or minus the character if that must be spelled in bytes.
    """

    def __init__(self, words: list[str], pieces: Vocabulary, sharpness: float):
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        self.last = ends - 1
        word_end, offset = np.repeat(ends, sizes), np.arange(len(chars)) - np.repeat(ends - sizes, sizes)
        begin, end, piece, weight = self._ways(chars, word_end, pieces)
        weight *= sharpness
        before = np.where(offset[begin] > 0, begin - 1, -1)
        summed = np.zeros(len(chars) + 1)  # log of the weight of all ways there; the last entry is for starts
        share = np.empty(len(end))
        by_step = np.argsort(offset[end], kind="stable")
        for ways in np.split(by_step, np.cumsum(np.bincount(offset[end]))[:-1]):
            first = np.flatnonzero(np.diff(end[ways], prepend=-1))
            n = np.diff(first, append=len(ways))
            value = summed[before[ways]] + weight[ways]
            most = np.maximum.reduceat(value, first)
            value = np.exp(value - np.repeat(most, n))
            total = np.add.reduceat(value, first)
            summed[end[ways][first]] = most + np.log(total)
            share[ways] = value / np.repeat(total, n)
        final = np.flatnonzero(np.diff(end, append=-1))
        shares = np.cumsum(share)
        self.upto = end + shares - np.repeat(np.append(0, shares[final[:-1]]), np.diff(final, prepend=-1))
        self.upto[final] = end[final] + 1
        self.back, self.piece = before, piece

    @staticmethod
    def _ways(chars: np.ndarray, word_end: np.ndarray, pieces: Vocabulary) -> tuple[np.ndarray, ...]:
        """First and last character, piece and weight of every piece that fits somewhere, by last character."""
        start, hashes, length = np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0
        found = []
        while len(start):
            hashes = (hashes + chars[start + length]) * _FACTOR
            slot = hashes >> (np.uint64(64) - _TABLE_BITS)
            maybe = np.flatnonzero(pieces.is_piece[slot])
            at = np.minimum(np.searchsorted(pieces.hashes, hashes[maybe]), len(pieces.hashes) - 1)
            sure = pieces.hashes[at] == hashes[maybe]
            begin, at = start[maybe[sure]], at[sure]
            found.append((begin, begin + length, pieces.ids[at], pieces.weights[at]))
            if not length:
                spelled = np.setdiff1d(start, begin, assume_unique=True)
                code = chars[spelled].astype(np.int32)
                n_bytes = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
                found.append((spelled, spelled, -code, n_bytes * pieces.rarest))
            length += 1
            on = pieces.goes_on[slot] & (start + length < word_end[start])
            start, hashes = start[on], hashes[on]
        ways = [np.concatenate(c) for c in zip(*found)]
        order = np.argsort(ways[1], kind="stable")
        return tuple(c[order] for c in ways)

    def sample(self, word: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces drawn for each occurrence of a `word`, in a row, and their number by occurrence."""
        position, at, length = self.last[word], np.arange(len(word)), np.zeros(len(word), np.int64)
        taken = []
        while len(at):
            draw = (mixed(seeds[at] + np.uint64(len(taken))) >> np.uint64(34)) * 2.0**-30
            way = np.searchsorted(self.upto, position + draw, "right")
            taken.append((at, self.piece[way]))
            length[at] += 1
            position = self.back[way]
            at, position = at[position >= 0], position[position >= 0]
        ids, end = np.empty(length.sum(), np.int32), np.cumsum(length)
        for step, (at, piece) in enumerate(taken, 1):  # words were read from their ends
            ids[end[at] - step] = piece
        return ids, length


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, one for each of x."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def segment(texts: list[str], seeds: np.ndarray, pieces: Vocabulary, sharpness: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts in a row, and their number by text."""
    words = [t.split(" ") if t else [] for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    numbers: dict[str, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws), np.int64, n_words.sum())
    if not len(word):
        return np.empty(0, np.int32), n_words
    text = np.repeat(np.arange(len(texts)), n_words)
    place = np.arange(len(word)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    seed = mixed(seeds.view(np.uint64)[text] + mixed(place.astype(np.uint64)))
    ids, length = Lattice([" " + w for w in numbers], pieces, sharpness).sample(word, seed)
    text = np.repeat(text, length)
    odd = np.flatnonzero(ids <= 0)  # spell characters that are no piece
    codes, which = np.unique(-ids[odd], return_inverse=True)
    spelled = [pieces.of_byte[list(chr(c).encode())] for c in codes]
    size = np.ones(len(ids), np.int64)
    size[odd] = np.array([len(s) for s in spelled], np.int64)[which] if len(odd) else 0
    whole = np.repeat(ids, size)
    first = (np.cumsum(size) - size)[odd]
    for k in range(4):
        long = size[odd] > k
        whole[first[long] + k] = np.array([s[k] if k < len(s) else 0 for s in spelled], np.int32)[which[long]]
    return whole, np.bincount(text, size, len(texts)).astype(np.int64)


def read_back(ids: np.ndarray, pieces: Vocabulary) -> str:
    """The text of a row's piece ids."""
    return b"".join(map(pieces.reads.__getitem__, ids.tolist()))[1:].decode()


def sampled_pieces(docs: DataFrame, model: str, *, key: str = "doc_id", text: str = "text", seed: int = 0,
                   sharpness: float = 1.0) -> DataFrame:
    """One random segmentation per row under the SentencePiece file `model`: the key, piece_ids and lossless.

    The same key, seed and text always give the same pieces. A greater `sharpness` favours likely pieces.
    Characters outside the vocabulary become byte pieces. Null and empty texts have no pieces. `lossless`
    tells whether the pieces decode to the very same text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(size // TOGETHER)) + 1), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b):
                texts = [t or "" for t in part["text"].to_pylist()]
                ids, n = segment(texts, part["seed"].to_numpy(), pieces, sharpness)
                ends = np.append(0, np.cumsum(n))
                same = [read_back(ids[a:b], pieces) == t for t, a, b in zip(texts, ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["key"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(same, pa.bool_())],
                    ["key", "piece_ids", "lossless"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), key).alias("seed"))
    schema = StructType().add("key", rows.schema["key"].dataType).add("piece_ids", ArrayType(IntegerType())).add("lossless", "boolean")
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decoded(ids: Column | str, model: str) -> Column:
    """The text that piece ids spell; null for null."""
    @F.arrow_udf(StringType())
    def decode(rows: pa.Array) -> pa.Array:
        pieces, values = vocabulary(model), rows.values.to_numpy()
        spans = zip(rows.offsets.to_pylist(), rows.offsets[1:].to_pylist(), rows.is_valid().to_pylist())
        return pa.array([read_back(values[a:b], pieces) if known else None for a, b, known in spans], pa.string())

    return decode(ids)
