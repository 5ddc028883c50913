"""Small hand-built inputs and a NumPy brute force for the zoning tests."""

import json

import numpy as np

from vesselrisk.schemas import PROTECTED_AREAS, RAW_VESSEL_EVENTS, WATCH_REGIONS


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": list(rings)})


def multipolygon(*polys):
    return json.dumps({"type": "MultiPolygon", "coordinates": [list(p) for p in polys]})


def regions_df(spark, rows):
    """rows: (region, bbox, wdpa_ids, edge_buffer_km)"""
    import datetime as dt

    full = [(r, r.title(), "made-up region", bbox, dt.date(2025, 1, 1), dt.date(2025, 3, 31), ids, km, 6,
             ["effort"], ["fishing", "encounter", "loitering", "port_visit", "gap"]) for r, bbox, ids, km in rows]
    return spark.createDataFrame(full, WATCH_REGIONS)


def areas_df(spark, rows):
    """rows: (site_id, name, geometry text, layer)"""
    full = [(sid, name, "II", "1", layer, 2000, geom) for sid, name, geom, layer in rows]
    return spark.createDataFrame(full, PROTECTED_AREAS)


def events_df(spark, rows):
    """rows: (id, region, lon, lat, vessel, event_type, start, end)"""
    import datetime as dt

    full = []
    for eid, region, lon, lat, vessel, etype, start, end in rows:
        pos = None if lon is None and lat is None else (lat, lon)
        full.append((eid, etype, start, end, pos, None if vessel is None else (vessel, "NAME", "XXX", "fishing"),
                     etype, region, dt.datetime(2025, 4, 1)))
    return spark.createDataFrame(full, RAW_VESSEL_EVENTS)


def brute_pairs(points, shapes):
    """points: list of (region, event_id, lon, lat); shapes: list of (region, mpa_id, parts, radius).
    Returns {(region, event_id, mpa_id): is_inside} for every pair within the radius."""
    out = {}
    for region, mpa, parts, radius in shapes:
        for reg, eid, px, py in points:
            if reg != region or px is None or py is None:
                continue
            dmin = np.inf
            inside = False
            for part in parts:
                odd = False
                for ring in part:
                    a = np.asarray(ring, dtype=float)
                    if (a[0] != a[-1]).any():
                        a = np.vstack([a, a[:1]])
                    for (x1, y1), (x2, y2) in zip(a[:-1], a[1:]):
                        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                            odd = not odd
                        dx, dy = x2 - x1, y2 - y1
                        ll = dx * dx + dy * dy
                        t = 0.0 if ll == 0 else min(1.0, max(0.0, ((px - x1) * dx + (py - y1) * dy) / ll))
                        dmin = min(dmin, float(np.hypot(px - (x1 + t * dx), py - (y1 + t * dy))))
                inside = inside or odd
            inside = inside and dmin > 0
            if inside or dmin <= radius:
                out[(reg, eid, mpa)] = out.get((reg, eid, mpa), False) or inside
    return out
