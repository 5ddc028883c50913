"""Region configuration: the dimension that drives every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kilometres per degree used for planar degree buffers.
KM_PER_DEGREE = 111.0


def region_catalog(regions: DataFrame) -> DataFrame:
    """One row per configured region with its box split into bounds and the buffer radius in degrees."""
    return regions.select(
        "region",
        "name",
        F.element_at("bbox", 1).alias("min_lon"),
        F.element_at("bbox", 2).alias("min_lat"),
        F.element_at("bbox", 3).alias("max_lon"),
        F.element_at("bbox", 4).alias("max_lat"),
        "date_start",
        "date_end",
        "edge_buffer_km",
        (F.col("edge_buffer_km") / F.lit(KM_PER_DEGREE)).alias("radius_deg"),
        "cell_resolution",
        "event_types",
        "wdpa_ids",
    )


class UnknownRegion(ValueError):
    """A region name that is not configured."""


def require_region(regions: DataFrame, region: str) -> None:
    """Raise `UnknownRegion` unless `region` is configured (names compare exactly).

    The check reads only the small configuration table.
    """
    if not isinstance(region, str) or regions.where(F.col("region") == F.lit(region)).limit(1).count() == 0:
        raise UnknownRegion(f"unknown region: {region!r}")


def select_region(catalog: DataFrame, region: str) -> DataFrame:
    """The catalog row of one region; an unknown name is an error, never an empty result."""
    require_region(catalog, region)
    return catalog.where(F.col("region") == F.lit(region))


def month_ranges(regions: DataFrame) -> DataFrame:
    """Each region's date range cut into calendar months, clipped to the range at both ends."""
    months = regions.select(
        "region",
        "date_start",
        "date_end",
        F.explode(
            F.sequence(F.trunc("date_start", "month"), F.trunc("date_end", "month"), F.expr("interval 1 month"))
        ).alias("month"),
    )
    return months.select(
        "region",
        F.greatest("month", "date_start").alias("month_start"),
        F.least(F.last_day("month"), "date_end").alias("month_end"),
    )


def bbox_ring(min_lon, min_lat, max_lon, max_lat):
    """Closed counter-clockwise ring of a box as an array of [lon, lat] pairs."""
    return F.array(
        F.array(min_lon, min_lat),
        F.array(max_lon, min_lat),
        F.array(max_lon, max_lat),
        F.array(min_lon, max_lat),
        F.array(min_lon, min_lat),
    )


def bbox_polygon(regions: DataFrame) -> DataFrame:
    """Each region's box as a closed ring and as GeoJSON Polygon text."""
    b = [F.element_at("bbox", i) for i in (1, 2, 3, 4)]
    ringed = regions.select("region", bbox_ring(*b).alias("ring"))
    return ringed.select(
        "region",
        "ring",
        F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array("ring").alias("coordinates"))).alias("geojson"),
    )


def overview_extent(regions: DataFrame) -> DataFrame:
    """The single box covering every configured region, with the number of regions."""
    return regions.agg(
        F.min(F.element_at("bbox", 1)).alias("min_lon"),
        F.min(F.element_at("bbox", 2)).alias("min_lat"),
        F.max(F.element_at("bbox", 3)).alias("max_lon"),
        F.max(F.element_at("bbox", 4)).alias("max_lat"),
        F.count(F.lit(1)).alias("n_regions"),
    )


# Reference SQL (DuckDB, over the input tables registered as views) for the jobs above.
REGION_CATALOG_SQL = """
select region, name, bbox[1] as min_lon, bbox[2] as min_lat, bbox[3] as max_lon, bbox[4] as max_lat,
       date_start, date_end, edge_buffer_km, edge_buffer_km / 111.0 as radius_deg, cell_resolution,
       event_types, wdpa_ids
from watch_regions
"""

MONTH_RANGES_SQL = """
select region, greatest(cast(m as date), date_start) as month_start,
       least(last_day(cast(m as date)), date_end) as month_end
from (select region, date_start, date_end,
             unnest(generate_series(date_trunc('month', date_start), date_trunc('month', date_end),
                                    interval 1 month)) as m
      from watch_regions)
"""

OVERVIEW_EXTENT_SQL = """
select min(bbox[1]) as min_lon, min(bbox[2]) as min_lat, max(bbox[3]) as max_lon, max(bbox[4]) as max_lat,
       count(*) as n_regions
from watch_regions
"""
