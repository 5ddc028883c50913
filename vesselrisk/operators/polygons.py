"""Protected-area polygons: parsing, per-region selection, outline segments and buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselrisk.functions import planar
from vesselrisk.functions.geojson import geometry_parts, parts_envelope, parts_valid, parts_vertex_count
from vesselrisk.operators.staging import site_id_text


def parse_polygons(areas: DataFrame) -> DataFrame:
    """Every protected-area row with its geometry as nested arrays, envelope and vertex count."""
    parsed = areas.select("site_id", "layer", geometry_parts(F.col("geometry")).alias("parts"))
    # Coordinates that can't be read leave a null inside the parts.
    readable = F.forall(F.flatten(F.array("parts")), lambda polygon: polygon.isNotNull())
    parsed = parsed.withColumn("parts", F.when(readable, F.col("parts")))
    env = parts_envelope(F.col("parts"))
    return parsed.select(
        "site_id",
        "layer",
        "parts",
        env[0].alias("min_lon"),
        env[1].alias("min_lat"),
        env[2].alias("max_lon"),
        env[3].alias("max_lat"),
        F.when(F.col("parts").isNotNull(), parts_vertex_count(F.col("parts"))).alias("n_vertices"),
    )


def site_names(areas: DataFrame) -> DataFrame:
    """One row per site id: of the 'wdpa' layer if there is one, then the lowest name and category, nulls last."""
    named = areas.where(F.col("site_id").isNotNull())
    pick = F.min_by(
        F.struct(F.col("site_name").alias("mpa_name"), F.col("iucn_cat").alias("iucn_category")),
        F.struct((F.col("layer") != "wdpa").alias("not_wdpa"), F.isnull("site_name").alias("unnamed"), "site_name",
                 F.isnull("iucn_cat").alias("no_category"), "iucn_cat"),
    )
    return (
        named.groupBy(site_id_text(F.col("site_id")).alias("mpa_id"))
        .agg(pick.alias("n"))
        .select("mpa_id", "n.mpa_name", "n.iucn_category")
    )


def site_shapes(areas: DataFrame) -> DataFrame:
    """Distinct (site, geometry) shapes with parsed parts and envelope.

    Rows repeating a site with the same geometry collapse into one shape; a site listed
    with two different outlines keeps both, each identified by `shape` (a hash of its text),
    so a point inside either counts for the site.
    """
    rows = areas.where(F.col("site_id").isNotNull() & F.col("geometry").isNotNull())
    shapes = rows.groupBy(
        site_id_text(F.col("site_id")).alias("mpa_id"), F.xxhash64("geometry").alias("shape")
    ).agg(F.min("geometry").alias("geometry"))
    parsed = shapes.select("mpa_id", "shape", geometry_parts(F.col("geometry")).alias("parts"))
    parsed = parsed.where(parts_valid(F.col("parts")))
    env = parts_envelope(F.col("parts"))
    return parsed.select(
        "mpa_id", "shape", "parts",
        env[0].alias("min_lon"), env[1].alias("min_lat"), env[2].alias("max_lon"), env[3].alias("max_lat"),
    )


def shape_segments(shapes: DataFrame, keys: list[str]) -> DataFrame:
    """Outline segments of every ring: keys + mpa_id, shape, part, ring, seq, x1, y1, x2, y2.

    Rings that are not closed get their closing segment; zero-length segments are dropped.
    """
    parts = shapes.select(*keys, "mpa_id", "shape", F.posexplode("parts").alias("part", "rings"))
    rings = parts.select(*keys, "mpa_id", "shape", "part", F.posexplode("rings").alias("ring", "pts"))
    first = F.element_at("pts", 1)
    last = F.element_at("pts", -1)
    rings = rings.withColumn(
        "pts",
        F.when((first[0] != last[0]) | (first[1] != last[1]), F.concat("pts", F.array(first))).otherwise(F.col("pts")),
    )
    segs = rings.select(
        *keys, "mpa_id", "shape", "part", "ring",
        F.posexplode(F.arrays_zip(F.slice("pts", 1, F.size("pts") - 1), F.slice("pts", 2, F.size("pts") - 1)))
        .alias("seq", "s"),
    )
    segs = segs.select(
        *keys, "mpa_id", "shape", "part", "ring", "seq",
        F.col("s")["0"][0].alias("x1"), F.col("s")["0"][1].alias("y1"),
        F.col("s")["1"][0].alias("x2"), F.col("s")["1"][1].alias("y2"),
    )
    return segs.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def region_shapes(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Each region's protected-area shapes: the polygon meets the region's closed box and,
    when the region has an allow-list, the site id text is one of its entries exactly.

    The region side is the fixed-size configuration, so it is broadcast into an envelope
    join; candidates are then refined exactly: some outline segment touches the box, or a
    box corner lies inside the polygon (the box sits within the outline).
    """
    shapes = site_shapes(areas)
    boxes = catalog.select("region", "min_lon", "min_lat", "max_lon", "max_lat", "wdpa_ids", "radius_deg")
    b = boxes.alias("b")
    s = shapes.alias("s")
    cand = s.join(
        F.broadcast(b),
        (F.col("s.min_lon") <= F.col("b.max_lon")) & (F.col("s.max_lon") >= F.col("b.min_lon"))
        & (F.col("s.min_lat") <= F.col("b.max_lat")) & (F.col("s.max_lat") >= F.col("b.min_lat"))
        & ((F.size("b.wdpa_ids") == 0) | F.array_contains("b.wdpa_ids", F.col("s.mpa_id"))),
    ).select(
        "b.region", "s.mpa_id", "s.shape", "s.parts",
        "s.min_lon", "s.min_lat", "s.max_lon", "s.max_lat", "b.radius_deg",
        F.col("b.min_lon").alias("box_x0"), F.col("b.min_lat").alias("box_y0"),
        F.col("b.max_lon").alias("box_x1"), F.col("b.max_lat").alias("box_y1"),
    )
    contained = (
        (F.col("min_lon") >= F.col("box_x0")) & (F.col("max_lon") <= F.col("box_x1"))
        & (F.col("min_lat") >= F.col("box_y0")) & (F.col("max_lat") <= F.col("box_y1"))
    )
    inside_box = cand.where(contained)
    border = cand.where(~contained)
    segs = shape_segments(border, ["region", "box_x0", "box_y0", "box_x1", "box_y1"])
    hits = segs.select(
        "region", "mpa_id", "shape", "part",
        planar.segment_meets_box("x1", "y1", "x2", "y2", "box_x0", "box_y0", "box_x1", "box_y1").alias("meets"),
        planar.ray_crossing("box_x0", "box_y0", "x1", "y1", "x2", "y2").cast("int").alias("cross"),
    )
    per_part = hits.groupBy("region", "mpa_id", "shape", "part").agg(
        F.bool_or("meets").alias("meets"), F.sum("cross").alias("crossings")
    )
    met = (
        per_part.where(F.col("meets") | (F.col("crossings") % 2 == 1))
        .select("region", "mpa_id", "shape").distinct()
    )
    keep_cols = ["region", "mpa_id", "shape", "parts", "min_lon", "min_lat", "max_lon", "max_lat", "radius_deg"]
    picked = inside_box.select(*keep_cols).unionByName(
        border.join(met, ["region", "mpa_id", "shape"]).select(*keep_cols))
    return picked


def extract_region_polygons(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per (region, mpa_id) selected for the region, with the site's name and category."""
    picked = region_shapes(catalog, areas).select("region", "mpa_id").distinct()
    return picked.join(site_names(areas), "mpa_id", "left").select("region", "mpa_id", "mpa_name", "iucn_category")


def buffer_degrees(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Each region's protected areas with the planar buffer radius in degrees and the
    buffer's envelope (the envelope of all vertices widened by the radius on every side).

    Membership of the buffer itself is "planar distance to the polygon at most the radius",
    evaluated exactly by the spatial join, so round corners count.
    """
    shapes = region_shapes(catalog, areas)
    r = F.col("radius_deg")
    return shapes.groupBy("region", "mpa_id").agg(
        F.first(r).alias("radius_deg"),
        (F.min("min_lon") - F.first(r)).alias("min_lon"),
        (F.min("min_lat") - F.first(r)).alias("min_lat"),
        (F.max("max_lon") + F.first(r)).alias("max_lon"),
        (F.max("max_lat") + F.first(r)).alias("max_lat"),
    )


def buffer_metric(areas: DataFrame, buffer_m: float = 10_000.0) -> DataFrame:
    """Site envelopes in Web Mercator metres, widened by `buffer_m` on each side."""
    shapes = site_shapes(areas)
    pts = shapes.select("mpa_id", F.explode(F.flatten(F.flatten("parts"))).alias("p"))
    xy = pts.select("mpa_id", planar.mercator_x(F.col("p")[0]).alias("x"), planar.mercator_y(F.col("p")[1]).alias("y"))
    m = F.lit(buffer_m)
    return xy.groupBy(F.col("mpa_id").cast("bigint").alias("site_id")).agg(
        (F.min("x") - m).alias("min_x"), (F.min("y") - m).alias("min_y"),
        (F.max("x") + m).alias("max_x"), (F.max("y") + m).alias("max_y"),
    )


# Reference SQL (DuckDB), built on the brute-force zoning CTEs: the region shapes, names
# and envelopes, and Web Mercator envelopes of all sites.
def _zoned_sql(select: str) -> str:
    from vesselrisk.operators.spatial import ZONED_EVENTS_CTES

    return "with " + ZONED_EVENTS_CTES + select


EXTRACT_REGION_POLYGONS_SQL = _zoned_sql(""",
names as (
    select cast(site_id as varchar) as mpa_id,
           arg_min(struct_pack(n := site_name, c := iucn_cat),
                   struct_pack(a := layer <> 'wdpa', b := site_name is null, c := site_name, d := iucn_cat is null, e := iucn_cat)) as nm
    from protected_areas where site_id is not null group by site_id)
select distinct rs.region, rs.mpa_id, names.nm.n as mpa_name, names.nm.c as iucn_category
from region_shapes rs left join names on names.mpa_id = rs.mpa_id
""")

BUFFER_DEGREES_SQL = _zoned_sql("""
select rs.region, rs.mpa_id, min(rs.r) as radius_deg, min(e.ex0) - min(rs.r) as min_lon,
       min(e.ey0) - min(rs.r) as min_lat, max(e.ex1) + min(rs.r) as max_lon, max(e.ey1) + min(rs.r) as max_lat
from region_shapes rs join env e on e.mpa_id = rs.mpa_id and e.geometry = rs.geometry
group by rs.region, rs.mpa_id
""")

BUFFER_METRIC_SQL = _zoned_sql("""
select cast(mpa_id as bigint) as site_id,
       min(6378137 * radians(x1)) - 10000 as min_x, min(6378137 * ln(tan(pi() / 4 + radians(y1) / 2))) - 10000 as min_y,
       max(6378137 * radians(x1)) + 10000 as max_x, max(6378137 * ln(tan(pi() / 4 + radians(y1) / 2))) + 10000 as max_y
from segs group by mpa_id
""")
