"""Protected areas as map features with simplified outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselrisk.operators.serving import rank_in_region
from vesselrisk.operators.staging import site_id_text


def _closed(ring: Column) -> Column:
    return F.when(ring[0] != F.element_at(ring, -1), F.concat(ring, F.array(ring[0]))).otherwise(ring)


def simplified_outlines(rings: DataFrame) -> DataFrame:
    """mpa_id and `geometry`, the GeoJSON text of each site, put together from simplified rings.

    Each hole stays in its own polygon.  A site that several layers hold is taken from the first by name.
    """
    usable = rings.where(F.size("ring") > 0).withColumn("ring", _closed(F.col("ring")))
    polygons = usable.groupBy("site_id", "layer", "part").agg(F.array_sort(F.collect_list(F.struct("ring_index", "ring"))).alias("rings"))
    sites = polygons.groupBy("site_id", "layer").agg(F.array_sort(F.collect_list(F.struct("part", F.col("rings.ring").alias("rings")))).alias("parts"))
    one = sites.groupBy("site_id").agg(F.min_by("parts.rings", "layer").alias("parts"))

    def geometry(kind: str, coordinates: Column) -> Column:
        return F.concat(F.lit(f'{{"type":"{kind}","coordinates":'), F.to_json(coordinates), F.lit("}"))

    parts = F.col("parts")
    return one.select(site_id_text(F.col("site_id")).alias("mpa_id"), F.when(
        F.size(parts) == 1, geometry("Polygon", parts[0])).otherwise(geometry("MultiPolygon", parts)).alias("geometry"))


def mpa_features(areas: DataFrame, scores: DataFrame, outlines: DataFrame) -> DataFrame:
    """Each region's areas with score, rank in the region and a GeoJSON Feature that carries all of it.

    Areas without a score have no rank.
    """
    scored = scores.where("score is not null").select("region", "mpa_id", "score", rank_in_region().alias("rank"))
    found = areas.select("region", "mpa_id", "mpa_name").join(scored, ["region", "mpa_id"], "left").join(outlines, "mpa_id", "left")
    told = F.to_json(F.struct("region", "mpa_id", "mpa_name", "score", "rank"), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce("geometry", F.lit("null")), F.lit(',"properties":'), told, F.lit("}"))
    return found.select("region", "mpa_id", "mpa_name", "score", "rank", feature.alias("feature"))
