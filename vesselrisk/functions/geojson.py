"""GeoJSON Polygon / MultiPolygon text to nested coordinate arrays, in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vesselrisk.schemas import PARTS

_ENVELOPE = "struct<type:string, coordinates:string>"
_POLYGON = "array<array<array<double>>>"


def geometry_parts(text: Column) -> Column:
    """Geometry text as a list of polygons, each a list of rings of [lon, lat] pairs.

    A Polygon becomes a one-polygon list; other types, malformed text and null give null.
    The coordinates are read as raw JSON text first and then typed by the geometry type.
    """
    g = F.from_json(text, _ENVELOPE)
    return (
        F.when(g["type"] == "Polygon", F.array(F.from_json(g["coordinates"], _POLYGON)))
        .when(g["type"] == "MultiPolygon", F.from_json(g["coordinates"], PARTS.simpleString()))
        .cast(PARTS)
    )


def _all_points(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def parts_envelope(parts: Column) -> list[Column]:
    """[min_lon, min_lat, max_lon, max_lat] of every vertex of a parts value."""
    pts = _all_points(parts)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return [F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)]


def parts_vertex_count(parts: Column) -> Column:
    """Number of [lon, lat] pairs over all rings."""
    return F.size(_all_points(parts)).cast("bigint")


def parts_valid(parts: Column) -> Column:
    """True when the parts hold at least one ring with three or more points."""
    return parts.isNotNull() & (F.size(F.filter(F.flatten(parts), lambda r: F.size(r) >= 3)) > 0)
