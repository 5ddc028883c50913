"""Hotspots in a box, map features, published messages and parsed polygons against plain recomputation."""

import json

import pytest
from tests.geo import areas_df, multipolygon, polygon, regions_df, square
from vesselrisk.operators.features import mpa_features, simplified_outlines
from vesselrisk.operators.polygons import extract_region_polygons
from vesselrisk.operators.simplify import simplify_polygons
from vesselrisk.sources.regions import region_catalog


def test_area_features(spark):
    regions = regions_df(spark, [("r", [0.0, 0.0, 10.0, 10.0], [], 10.0)])
    hole = square(2.0, 2.0, 3.0, 3.0)[::-1]
    areas = areas_df(spark, [(1, "Made-up, two parts", multipolygon([square(1.0, 1.0, 4.0, 4.0), hole], [square(5.0, 5.0, 5.0001, 5.0001)]), "wdpa"),
                             (2, 'Made-up "quoted"', polygon(square(6.0, 6.0, 7.0, 7.0)), "oecm"), (3, None, polygon(square(8.0, 8.0, 9.0, 9.0)), "wdpa"),
                             (4, "Made-up, no score", polygon(square(8.0, 1.0, 9.0, 2.0)), "wdpa")])
    scores = spark.createDataFrame([("r", "1", 3.0), ("r", "2", 5.0000001), ("r", "3", 5.0), ("other", "4", 9.0)], "region string, mpa_id string, score double")
    found = mpa_features(extract_region_polygons(region_catalog(regions), areas), scores, simplified_outlines(simplify_polygons(areas))).collect()
    assert {r["mpa_id"]: r["rank"] for r in found} == {"1": 3, "2": 1, "3": 1, "4": None}
    for r in found:
        feature = json.loads(r["feature"])
        assert feature["properties"] == {c: r[c] for c in ("region", "mpa_id", "mpa_name", "score", "rank")}
        if r["mpa_id"] == "1":
            assert feature["geometry"] == {"type": "MultiPolygon", "coordinates": [[square(1.0, 1.0, 4.0, 4.0), hole], [square(5.0, 5.0, 5.0001, 5.0001)]]}
        else:
            assert feature["geometry"]["type"] == "Polygon"


def test_rings_of_two_points_are_kept(spark):
    areas = areas_df(spark, [(1, "Made-up, only a line", polygon([[1.0, 1.0], [2.0, 2.0]]), "wdpa")])
    assert [r["ring"] for r in simplify_polygons(areas).collect()] == [[[1.0, 1.0], [2.0, 2.0]]]
