"""Planar geometry as Column expressions: crossings, segment distance, box tests, Mercator.

Everything stays inside whole-stage codegen; divisions are guarded so ANSI mode never
divides by zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator sphere radius in metres.
EARTH_RADIUS_M = 6378137.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def straddles(v, a1, a2) -> Column:
    """Half-open straddle: exactly one of the two endpoint coordinates lies above `v`."""
    v, a1, a2 = _c(v), _c(a1), _c(a2)
    return (a1 > v) != (a2 > v)


def right_of(px, py, x1, y1, x2, y2) -> Column:
    """For a segment straddling y = py: its crossing with that line lies strictly right of px.

    Division-free: the sign of the cross product, flipped by the segment's direction.
    """
    px, py, x1, y1, x2, y2 = map(_c, (px, py, x1, y1, x2, y2))
    cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    return (cross > 0) == (y2 > y1)


def ray_crossing(px, py, x1, y1, x2, y2) -> Column:
    """The rightward ray from (px, py) crosses the segment (even-odd rule, half-open)."""
    return straddles(py, y1, y2) & right_of(px, py, x1, y1, x2, y2)


def above_of(px, py, x1, y1, x2, y2) -> Column:
    """For a segment straddling x = px: its crossing with that line lies strictly above py."""
    px, py, x1, y1, x2, y2 = map(_c, (px, py, x1, y1, x2, y2))
    cross = (y2 - y1) * (px - x1) - (py - y1) * (x2 - x1)
    return (cross > 0) == (x2 > x1)


def segment_distance(px, py, x1, y1, x2, y2) -> Column:
    """Euclidean distance from a point to a segment."""
    px, py, x1, y1, x2, y2 = map(_c, (px, py, x1, y1, x2, y2))
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - x1) * dx + (py - y1) * dy) / len2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    ex = px - (x1 + t * dx)
    ey = py - (y1 + t * dy)
    return F.sqrt(ex * ex + ey * ey)


def segment_meets_box(x1, y1, x2, y2, bx0, by0, bx1, by1) -> Column:
    """The segment touches or crosses the closed box [bx0, bx1] x [by0, by1].

    Separating-axis test: the bounding boxes overlap and the box corners do not all lie
    strictly on one side of the segment's line.
    """
    x1, y1, x2, y2, bx0, by0, bx1, by1 = map(_c, (x1, y1, x2, y2, bx0, by0, bx1, by1))
    overlap = (
        (F.least(x1, x2) <= bx1) & (F.greatest(x1, x2) >= bx0)
        & (F.least(y1, y2) <= by1) & (F.greatest(y1, y2) >= by0)
    )
    dx = x2 - x1
    dy = y2 - y1

    def side(cx, cy):
        return dx * (cy - y1) - dy * (cx - x1)

    sides = [side(bx0, by0), side(bx1, by0), side(bx1, by1), side(bx0, by1)]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for s in sides[1:]:
        all_pos = all_pos & (s > 0)
        all_neg = all_neg & (s < 0)
    return overlap & ~(all_pos | all_neg)


def mercator_x(lon) -> Column:
    """Web Mercator x in metres."""
    return F.lit(EARTH_RADIUS_M) * F.radians(_c(lon))


def mercator_y(lat) -> Column:
    """Web Mercator y in metres."""
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2))
