"""Douglas-Peucker simplification of protected-area rings.

Rings are exploded by Spark, so each task simplifies whole rings in NumPy; nothing is
gathered per polygon or per layer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselrisk.functions.geojson import geometry_parts

# Tolerance in degrees, and the fewest points a simplified ring may keep.
TOLERANCE_DEG = 0.001
MIN_RING_POINTS = 4
RING_SCHEMA = ("site_id bigint, layer string, part int, ring_index int, ring array<array<double>>, "
               "n_in int, n_out int")


def _seg_dist(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = b - a
    len2 = float(d @ d)
    if len2 == 0.0:
        return np.sqrt(((p - a) ** 2).sum(axis=1))
    t = np.clip(((p - a) @ d) / len2, 0.0, 1.0)
    proj = a + t[:, None] * d
    return np.sqrt(((p - proj) ** 2).sum(axis=1))


def douglas_peucker(pts: np.ndarray, tol: float) -> np.ndarray:
    """Indices kept by Douglas-Peucker with both endpoints fixed (iterative, no recursion)."""
    n = len(pts)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b <= a + 1:
            continue
        dist = _seg_dist(pts[a + 1:b], pts[a], pts[b])
        k = int(np.argmax(dist))
        if dist[k] > tol:
            m = a + 1 + k
            keep[m] = True
            stack.append((a, m))
            stack.append((m, b))
    return np.nonzero(keep)[0]


def _simplify_batches(tol: float):
    def run(batches):
        for pdf in batches:
            rings, n_in, n_out = [], [], []
            for ring in pdf["ring"]:
                pts = np.array([list(p) for p in ring], dtype="float64")
                idx = douglas_peucker(pts, tol) if len(pts) >= 3 else np.arange(len(pts))
                out = pts[idx] if len(idx) >= MIN_RING_POINTS else pts
                rings.append(out.tolist())
                n_in.append(len(pts))
                n_out.append(len(out))
            yield pd.DataFrame({
                "site_id": pdf["site_id"], "layer": pdf["layer"], "part": pdf["part"],
                "ring_index": pdf["ring_index"], "ring": rings, "n_in": n_in, "n_out": n_out,
            })

    return run


def simplify_polygons(areas: DataFrame, tol: float = TOLERANCE_DEG) -> DataFrame:
    """One simplified ring per (site_id, layer, part, ring_index); repeats of a (site, layer) count once."""
    rows = areas.where(F.col("site_id").isNotNull() & F.col("geometry").isNotNull())
    once = rows.groupBy("site_id", "layer").agg(F.min("geometry").alias("geometry"))
    parsed = once.select("site_id", "layer", geometry_parts(F.col("geometry")).alias("parts"))
    parts = parsed.select("site_id", "layer", F.posexplode("parts").alias("part", "rings"))
    rings = parts.select("site_id", "layer", "part", F.posexplode("rings").alias("ring_index", "ring"))
    return rings.where("ring is not null").mapInPandas(_simplify_batches(tol), RING_SCHEMA)
