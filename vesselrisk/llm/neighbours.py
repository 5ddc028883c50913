"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns vectors into binary codes that keep near vectors near. Codes are split into
substrings with an index each. If two codes differ in at most r bits, then in one of m substrings they
differ in at most r/m, so probing the near values of each substring finds every code within r.
The codes found are ranked by exact distance. The radius is learned too: it holds nearly
all true neighbours within the sample.

Queries and vectors meet in blocks. Of equal vectors only those that can still be in a result are
compared: more than k of them never are, since ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that codes are learned from at most, on average; they are picked by a hash of the key.
SAMPLE = 10_000
ROTATION_STEPS = 30
#: Share of the true neighbours in the sample that the radius must hold.
COVERED = 0.99
SUBSTRING_BITS, MAX_BITS = 8, 64
#: Vectors and queries in a block, and the least number of vector blocks.
VECTOR_BLOCK, QUERY_BLOCK, LEAST_BLOCKS = 1 << 18, 1 << 16, 16

_DIFFERENCES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """A mean, a rotation to at most 64 dimensions whose signs are the code, and the radius to search."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int = MAX_BITS

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as one row of bytes per vector, a substring each."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int) -> Codes:
    """Codes from the main directions of `sample`, rotated so that their signs lose least."""
    mean = sample.mean(axis=0)
    _, directions = np.linalg.eigh((sample - mean).T @ (sample - mean))
    directions = directions[:, ::-1][:, :MAX_BITS]
    projected = (sample - mean) @ directions
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(directions.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = left @ right
    codes = Codes(mean, directions @ rotation)
    packed = codes.of(sample)
    apart = []
    for q in range(0, len(sample), max(1, len(sample) // 200)):
        distance = ((sample - sample[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        apart.append(np.bitwise_count(packed[np.argsort(distance)[:k]] ^ packed[q]).sum(axis=1))
    codes.radius = int(np.quantile(np.concatenate(apart), COVERED)) if len(sample) > k else MAX_BITS
    return codes


class SubstringIndex:
    """Rows of codes by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.sizes = [np.bincount(codes[:, s], minlength=256) for s in range(codes.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from `code` in at most `radius` bits."""
        found = np.zeros(len(self.codes), bool)
        near = radius // self.codes.shape[1]
        for s, sizes in enumerate(self.sizes):
            found[self.rows[np.repeat(_DIFFERENCES[code[s]] <= near, sizes), s]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` nearest `vectors` found for each of `queries` by Euclidean distance, except itself.

    Returns query_id, rank (from 1), the key and score, the distance; ties go to the smaller key. If
    there are at most `k` others, all of them are returned. Vectors that are null, zero, hold null or
    non-finite components, or differ in length from most others take no part on either side.
    """
    def usable(df, length=None):
        v = F.col("v")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        found = df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(finite & F.col("id").isNotNull())
        return found if length is None else found.where(F.size("v") == length)

    sizes = usable(vectors).groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    kind = vectors.schema[key].dataType.simpleString()
    result = f"query_id {kind}, id {kind}, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    length, n = sizes
    share = int(min(1.0, SAMPLE / n) * 1_000_000)
    sample = usable(vectors, length).where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_000)) < share)
    codes = learn_codes(_matrix(sample.select("v").toArrow()["v"]), k)  # bounded by SAMPLE
    n_blocks, n_query_blocks = max(LEAST_BLOCKS, n // VECTOR_BLOCK + 1), queries.count() // QUERY_BLOCK + 1

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), _matrix(table["v"])
        found: list[tuple] = []
        if len(ids) and len(asked):
            index, points = SubstringIndex(codes.of(own)), _matrix(asked["v"])
            for query, point, code in zip(asked["id"].to_numpy(), points, codes.of(points)):
                radius, rows = codes.radius, index.within(code, codes.radius)
                while len(rows) <= k and radius < MAX_BITS:  # too few: look further
                    radius = min(MAX_BITS, 2 * radius + 1)
                    rows = index.within(code, radius)
                rows = rows[ids[rows] != query]
                score = np.sqrt(((own[rows] - point) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], score))[:k]
                found.append((np.full(len(best), query), ids[rows][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)), schema=pa.schema(
            [("query_id", asked.schema.field("id").type), ("id", asked.schema.field("id").type), ("score", pa.float64())]))

    def numbers(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    equal = Window.partitionBy("v").orderBy("id")
    dealt = (usable(vectors, length).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
             .select("id", "v", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"), numbers(n_query_blocks).alias("queries")))
    asked = (usable(queries, length)
             .select("id", "v", numbers(n_blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(n_query_blocks)).cast("int").alias("queries")))
    pairs = dealt.groupBy("block", "queries").cogroup(asked.groupBy("block", "queries")).applyInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
