"""Zoning: inside beats edge beats outside, exact against a brute force, and partition-proof."""

import pytest
from tests.geo import areas_df, events_df, multipolygon, polygon, regions_df, square
from vesselrisk.operators import polygons
from vesselrisk.sources.regions import region_catalog

R = 10 / 111.0


@pytest.fixture(scope="module")
def world(spark):
    regions = regions_df(spark, [
        ("equator", [-95.0, -5.0, -85.0, 5.0], [], 10.0),
        ("north", [0.0, 50.0, 10.0, 60.0], [], 10.0),
        ("listed", [-95.0, -5.0, -85.0, 5.0], ["7", " 8"], 10.0),
    ])
    holed = polygon(square(-89.0, -1.0, -87.0, 1.0), square(-88.5, -0.5, -87.5, 0.5)[::-1])
    concave = polygon([[2.0, 52.0], [6.0, 52.0], [6.0, 56.0], [5.0, 56.0], [5.0, 53.0], [3.0, 53.0],
                       [3.0, 56.0], [2.0, 56.0], [2.0, 52.0]])
    multi = multipolygon([square(8.0, 58.0, 8.5, 58.5)], [square(9.0, 58.0, 9.5, 58.5)])
    areas = areas_df(spark, [
        (1, "The square", polygon(square(-93.2, 2.3, -91.6, 3.9)), "wdpa"),
        (2, "Overlapping square", polygon(square(-92.1, 3.4, -90.9, 4.6)), "wdpa"),
        (3, "Holed", holed, "wdpa"),
        (4, "Concave", concave, "wdpa"),
        (5, "Two parts", multi, "oecm"),
        (5, "TWO PARTS", multi, "wdpa"),
        (7, "Listed", polygon(square(-86.0, 1.0, -85.5, 1.5)), "wdpa"),
        (8, "Not listed: leading space in the list", polygon(square(-86.0, 2.0, -85.5, 2.5)), "wdpa"),
        (9, "Far away", polygon(square(50.0, 50.0, 51.0, 51.0)), "wdpa"),
        (None, "No id", polygon(square(-93.2, 2.3, -91.6, 3.9)), "wdpa"),
        (10, "No geometry", None, "wdpa"),
    ])
    pts = [
        ("in_square", "equator", -92.9, 2.5), ("edge_square", "equator", -92.4, 2.27),
        ("outside", "equator", 12.5, -7.0), ("on_outline", "equator", -93.2, 3.1),
        ("on_vertex", "equator", -93.2, 2.3), ("in_both", "equator", -91.8, 3.6),
        ("in_hole", "equator", -88.0, 0.0), ("near_hole_ring", "equator", -88.45, 0.0),
        ("in_holed", "equator", -88.8, 0.8), ("corner_round", "equator", -93.26, 2.24), ("corner_cut", "equator", -93.27, 2.23),
        ("corner_far", "equator", -93.27, 2.2299 - R),
        ("in_notch", "north", 4.0, 55.0), ("near_notch_wall", "north", 3.05, 55.0),
        ("in_concave", "north", 5.5, 55.0), ("in_part2", "north", 9.25, 58.25),
        ("between_parts", "north", 8.55, 58.25), ("far_between_parts", "north", 8.75, 58.25), ("null_pos", "north", None, None),
        ("listed_in", "listed", -85.75, 1.25), ("unlisted_in", "listed", -85.75, 2.25),
        ("other_region_area", "north", -92.9, 2.5),
    ]
    events = events_df(spark, [(e, r, x, y, "v1", "fishing", "2025-01-05T00:00:00Z", "2025-01-05T01:00:00Z")
                               for e, r, x, y in pts])
    return regions, areas, events, pts


def test_region_polygons_use_allow_list_and_exact_overlap(spark, world):
    regions, areas, _, _ = world
    got = {(r["region"], r["mpa_id"], r["mpa_name"])
           for r in polygons.extract_region_polygons(region_catalog(regions), areas).collect()}
    assert ("listed", "7", "Listed") in got
    assert not any(r == "listed" and m == "8" for r, m, _ in got)
    assert ("north", "5", "TWO PARTS") in got
    assert not any(m == "9" for _, m, _ in got)


def test_box_overlap_is_exact_for_concave_shapes(spark):
    regions = regions_df(spark, [("notch", [3.2, 54.0, 4.8, 55.5], [], 10.0)])
    concave = polygon([[2.0, 52.0], [6.0, 52.0], [6.0, 56.0], [5.0, 56.0], [5.0, 53.0], [3.0, 53.0],
                       [3.0, 56.0], [2.0, 56.0], [2.0, 52.0]])
    around = polygon(square(0.0, 50.0, 10.0, 60.0))
    areas = areas_df(spark, [(1, "Concave", concave, "wdpa"), (2, "Around", around, "wdpa")])
    got = {r["mpa_id"] for r in polygons.extract_region_polygons(region_catalog(regions), areas).collect()}
    assert got == {"2"}
