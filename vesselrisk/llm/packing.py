"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Packing is online with bounded space: a piece goes into the open sequence with the least free
space that holds it. The free spaces of the open sequences are the set bits of one number, so the
best fit is found by a shift. When more than a fixed number are open, the fullest closes. Every Spark
partition packs its own documents as it reads them: nothing is shuffled, no document is held longer
than its batch, and a task that runs again packs the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselrisk.llm.bytepairs import byte_bpe

OPEN_SEQUENCES = 512
#: Documents whose pieces are placed together, longest first, which leaves fewer gaps than their own order.
TOGETHER = 1000
END_OF_DOCUMENT = 0


class OpenSequences:
    """Best fit over at most `limit` open sequences of `size` tokens."""

    def __init__(self, size: int, limit: int = OPEN_SEQUENCES):
        self.size, self.limit = size, limit
        self.spaces = 0  # bit k is set if a sequence with k free tokens is open
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.open = self.begun = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of `length` tokens."""
        if fitting := self.spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.begun
            self.begun += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.size - space


def pieces(n: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after a shorter first piece if need be."""
    start, end = 0, n % size or min(n, size)
    while start < n:
        yield start, end - start
        start, end = end, end + size


def pack(docs: DataFrame, tokenizer: str, *, size: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their place in sequences of `size` tokens.

    A document is its text's ids under the byte-level BPE file `tokenizer` and a closing 0; null
    counts as empty. Only documents longer than `size` are cut. Returns the key, piece (from 0),
    start in the document, length, tokens (little-endian unsigned 32-bit ids), sequence_id and
    offset there. Sequences fill without gaps from offset 0.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, encoder = OpenSequences(size), byte_bpe(tokenizer)
        own = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                rows: list[tuple] = []
                for at, t in enumerate(part["text"].to_pylist()):
                    ids = encoder.ids(t or "") + end
                    rows += [(at, piece, start, length, ids[4 * start:4 * (start + length)])
                             for piece, (start, length) in enumerate(pieces(len(ids) // 4, size))]
                rows.sort(key=lambda row: row[3], reverse=True)
                places = [sequences.place(row[3]) for row in rows]
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(pa.array(at, pa.int64())),
                     *map(pa.array, columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())),
                     pa.array([own + sequence for sequence, _ in places], pa.int64()),
                     pa.array([offset for _, offset in places], pa.int64())],
                    ["key", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(packed, f"key {kind}, piece int, start long, length long, tokens binary, "
                                     "sequence_id long, offset long").withColumnRenamed("key", key)
