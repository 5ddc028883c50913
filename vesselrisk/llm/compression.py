"""Vector code compression: each part of a vector becomes the number of the nearest entry of a codebook.

The nearest entry is found by memoised grid cells. The space of a part is cut into a grid; a part's coarse
cell is a box that holds it. An entry whose least distance to the box exceeds another entry's greatest
distance can't be nearest to anything inside, so a cell's cache lists the others, and only those are
compared exactly. Both distances are bounded by the one to the box's centre, give or take half its
diagonal. Exact distances are sums of whole numbers below 2**53.

Codebooks are the only thing that reaches the driver: their size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselrisk.llm.storage import written

#: Cells along the spread of a codebook's entries.
CELLS_ACROSS = 64
MAX_CACHED_CELLS = 50_000
#: Parts that are compared at a time, to bound memory.
TOGETHER = 2048
#: Whole-number components are held within this range, so that squared distances stay exact.
LARGEST = 1 << 22


class GridCells:
    """Nearest entry of one codebook, by cells that remember which entries can be nearest in them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.squares = (self.entries ** 2).sum(axis=1)
        self.side = max(1.0, np.ceil(np.ptp(self.entries) / CELLS_ACROSS)) if self.entries.size else 1.0
        self._forget()

    def _forget(self) -> None:
        """Empty the cache: the number of each known cell, and per number a run of `possible` entries."""
        self.known: dict[bytes, int] = {}
        self.possible, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, cells: np.ndarray) -> None:
        """Remember which entries can be nearest in each of these new cells."""
        centres = (cells + 0.5) * self.side
        lengths = (centres ** 2).sum(axis=1)
        away = centres @ (-2 * self.entries.T)
        away += self.squares  # squared distances less the centres' own lengths
        reach = self.side * np.sqrt(cells.shape[1]) / 2 + 0.001
        limit = (np.sqrt(np.maximum(0, away.min(axis=1) + lengths)) + 2 * reach) ** 2 - lengths
        row, entry = np.divmod(np.flatnonzero(away <= limit[:, None]), len(self.entries))
        self.possible = np.concatenate([self.possible, entry])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(row, minlength=len(cells)))])

    def _numbers(self, cells: np.ndarray) -> np.ndarray:
        width = cells.shape[1] * cells.itemsize
        flat = cells.tobytes()
        keys = [flat[k:k + width] for k in range(0, len(flat), width)]
        if len(self.known) + len(keys) > MAX_CACHED_CELLS:
            self._forget()
        new = {key: at for at, key in enumerate(keys) if key not in self.known}
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self._learn(cells[list(new.values())])
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and the squared distance to it, ties to the lower number."""
        numbers, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(parts), TOGETHER):
            some = parts[at:at + TOGETHER]
            cell = self._numbers(np.floor(some / self.side).astype(np.int32))
            sizes = self.ends[cell + 1] - self.ends[cell]
            starts = np.cumsum(sizes) - sizes
            entry = self.possible[np.repeat(self.ends[cell] - starts, sizes) + np.arange(sizes.sum())]
            apart = np.repeat(some, sizes, axis=0) - self.entries[entry]
            distance = np.einsum("ij,ij->i", apart, apart)
            best = np.minimum.reduceat(distance, starts)
            # A cell lists its entries in ascending order: the first at the least distance is the lowest.
            first = np.flatnonzero(distance == np.repeat(best, sizes))
            numbers.append(entry[first[np.searchsorted(first, starts)]])
            distances.append(best.astype(np.int64))
        return np.concatenate(numbers), np.concatenate(distances)


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int, *others: str) -> DataFrame:
    """`key`, `v` and a struct `rest` of `others`, with each component x as the whole number floor(scale * x).

    Rows whose vector is null, holds null or non-finite components, or differs in length from most others
    are left out. Components beyond 2**22 after scaling count as 2**22.
    """
    v = F.col(vector).cast("array<double>")
    usable = vectors.where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")

    sizes = usable.groupBy(F.size(v).alias("length")).count().where("length > 0").orderBy(F.desc("count"), "length").first()
    return usable.where(F.size(v) == (sizes[0] if sizes else 0)).select(
        F.col(key).alias("key"), F.transform(v, whole).alias("v"), F.struct(F.lit(0).alias("none"), *others).alias("rest"))


def _parts(column: pa.Array, books: np.ndarray) -> np.ndarray:
    """Vectors as (part, vector, component)."""
    flat = column.flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), len(books), books.shape[2]).swapaxes(0, 1)


def fit_codebooks(whole: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) for the vectors of `whole_vectors`, cut into equal consecutive parts.

    They start as the vectors with the smallest keys. In each round every part goes to its nearest entry,
    and every entry with parts becomes their mean, rounded down. Fewer vectors than `entries` give as many entries.
    """
    first = whole.orderBy("key", "v").select("v").limit(entries).collect()
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    start = np.array([r["v"] for r in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [GridCells(book) for book in books]
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for p, own in enumerate(_parts(batch["v"], books)):
                nearest, _ = grids[p].nearest(own)
                counts[p] += np.bincount(nearest, minlength=books.shape[1])
                np.add.at(totals[p], nearest, own.astype(np.int64))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(totals.reshape(-1, books.shape[2])[used]), pa.list_(pa.int64()))],
                                         ["entry", "n", "total"])

    for _ in range(rounds):
        found = (whole.select("v").mapInArrow(sums, "entry long, n long, total array<long>")
                 .groupBy("entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(books.shape[2])]).alias("total")))
        books = books.copy()
        for entry, n, total in found.collect():  # at most parts * entries rows
            books[divmod(entry, books.shape[1])] = np.array(total, np.int64) // n
    return books


def compress(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """key, rest, code (a byte per part) and error, the squared distance to what the code stands for.

    Codes of more than 256 entries don't fit into bytes.
    """
    if books.shape[1] > 256:
        raise ValueError("a code has one byte per part, so a codebook holds 256 entries at most")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [GridCells(book) for book in books]
        for batch in batches:
            found = [grid.nearest(own) for grid, own in zip(grids, _parts(batch["v"], books))]
            code = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["rest"], pa.array(list(map(bytes, code)), pa.binary()), pa.array(sum(d for _, d in found))], ["key", "rest", "code", "error"])

    kinds = {c: whole.schema[c].dataType.simpleString() for c in ("key", "rest")}
    return whole.mapInArrow(codes, f"key {kinds['key']}, rest {kinds['rest']}, code binary, error long")


def decompress(code: bytes, books: np.ndarray) -> np.ndarray:
    """The whole-number vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, code)])


def compress_vectors(vectors: DataFrame, *others: str, key: str = "vec_id", vector: str = "embedding", scale: int = 1024,
                     parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors with the columns `others`, and the codebooks fitted to them."""
    whole = written(whole_vectors(vectors, key, vector, scale, *others))
    books = fit_codebooks(whole, parts=parts, entries=entries, rounds=rounds)
    return compress(whole, books), books
