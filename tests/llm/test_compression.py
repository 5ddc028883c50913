"""Vector codes against an exhaustive search for the nearest codebook entries."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vesselrisk.llm import compression, jobs


def brute_nearest(points, entries):
    apart = ((points[:, None].astype(np.int64) - entries.astype(np.int64)) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("cached", [compression.MAX_CACHED_CELLS, 10])
def test_cells_keep_the_nearest_entry(monkeypatch, cached):
    monkeypatch.setattr(compression, "MAX_CACHED_CELLS", cached)
    monkeypatch.setattr(compression, "TOGETHER", 100)
    rng = np.random.default_rng(0)
    for spread in (3, 400, 1 << 21):
        entries = rng.integers(-spread, spread, (200, 5))
        entries[7] = entries[3]  # a tie in every place
        points = np.concatenate([rng.integers(-2 * spread, 2 * spread, (700, 5)), entries, np.full((2, 5), compression.LARGEST)])
        got = compression.GridCells(entries).nearest(points.astype(float))
        assert all((g == w).all() for g, w in zip(got, brute_nearest(points, entries)))


def brute_codes(vectors, entries, rounds):
    """Codes, errors and codebooks of {key: whole-number vector} in four parts."""
    parts = np.stack([vectors[k] for k in sorted(vectors)]).reshape(len(vectors), 4, -1).swapaxes(0, 1)
    books = parts[:, :entries].copy()
    for step in range(rounds + 1):
        found = [brute_nearest(p, b) for p, b in zip(parts, books)]
        if step < rounds:
            for p, (nearest, _) in enumerate(found):
                for k in set(nearest.tolist()):
                    books[p, k] = parts[p][nearest == k].sum(axis=0) // (nearest == k).sum()
    return [bytes(c) for c in np.stack([n for n, _ in found], axis=1).astype(np.uint8)], sum(d for _, d in found), books


def test_codes_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = {k: rng.normal(size=12).astype(np.float32).tolist() for k in range(400)} | {k: [0.5] * 12 for k in range(400, 600)}
    label = {k: None if k % 7 == 0 else k % 3 for k in vectors}
    odd = [(901, None, 1), (902, [None] + [1.0] * 11, 1), (903, [float("nan")] * 12, 1), (904, [float("inf")] * 12, 1), (905, [1.0], 1)]
    rows = [(k, v, label[k]) for k, v in vectors.items()] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("key", F.lit("?"))
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = brute_codes({k: np.floor(1024 * np.array(v)).astype(np.int64) for k, v in vectors.items()}, 256, 4)
    per_label = {of: int(sum(e for k, e in zip(sorted(vectors), errors) if label[k] == of)) for of in (None, 0, 1, 2)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = [(k, c.hex(), e, per_label[label[k]], digest) for k, c, e in zip(sorted(vectors), codes, errors)]
    assert [tuple(r) for r in jobs.compressed_vectors(spark, str(tmp_path)).orderBy("vec_id").collect()] == want
    for k in (0, 450):
        off = compression.decompress(codes[k], books) - np.floor(1024 * np.array(vectors[k]))
        assert (off ** 2).sum() == errors[k]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(2, [1.0, 2.0]), (1, [0.0, 0.0]), (1, [0.0, 0.0])], "vec_id int, embedding array<double>")
    coded, books = compression.compress_vectors(df, parts=2)
    assert sorted((r["key"], bytes(r["code"]), r["error"]) for r in coded.collect()) == [(1, b"\0\0", 0), (1, b"\0\0", 0), (2, b"\2\2", 0)]
    assert books.shape == (2, 3, 1)
    assert compression.compress_vectors(df.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        compression.compress_vectors(df, parts=3)
