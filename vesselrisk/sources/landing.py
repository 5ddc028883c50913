"""Readers for landed JSON files, with declared schemas and tags taken from the file path.

Landed layout: `<root>/region=<region>/event_type=<type>/*.json` (JSON Lines, one event
per line, splittable) for events and `<root>/region=<region>/*` (one JSON array per file)
for effort reports and GeoJSON areas.  Partition discovery is switched off and the tags are parsed from
each row's `_metadata.file_path`, so the schema is exactly the declared one plus the tags.
Missing folders simply contribute no files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselrisk.schemas import AREA_COLLECTION, AREA_PROPERTIES, EFFORT_RECORD, EVENT_RECORD
from vesselrisk.sinks.tables import path_exists


def _tag(name: str) -> F.Column:
    return F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), f"/{name}=([^/]+)/", 1))


def scan_events(spark: SparkSession, root: str) -> DataFrame:
    """Every landed event record of every region and type, tagged with both from its folder."""
    cols = [f.name for f in EVENT_RECORD.fields]
    if not path_exists(spark, root):
        return spark.createDataFrame([], EVENT_RECORD).select(
            *cols, F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("string").alias("region"))
    raw = spark.read.schema(EVENT_RECORD).option("recursiveFileLookup", "true").option("mode", "PERMISSIVE") \
        .json(root)
    return raw.select(*cols, _tag("event_type").alias("event_type"), _tag("region").alias("region"))


def scan_effort(spark: SparkSession, root: str) -> DataFrame:
    """Every landed effort record, tagged with its region from the file's folder.

    Each file holds one JSON array, so files are read whole (`multiLine`); a region with
    no file gives no rows.
    """
    cols = [f.name for f in EFFORT_RECORD.fields]
    if not path_exists(spark, root):
        return spark.createDataFrame([], EFFORT_RECORD).select(
            F.lit(None).cast("string").alias("region"), *cols)
    raw = spark.read.schema(EFFORT_RECORD).option("multiLine", "true").option("recursiveFileLookup", "true") \
        .json(root)
    return raw.select(_tag("region").alias("region"), *cols)


def scan_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of the landed protected-area GeoJSON files, tagged with its region from the folder.

    Files hold a FeatureCollection each and are read whole; a region may have any number of them, or none.
    """
    if path_exists(spark, root):
        files = (spark.read.schema(AREA_COLLECTION).option("multiLine", "true").option("recursiveFileLookup", "true")
                 .json(root).select(_tag("region").alias("region"), F.explode("features").alias("f")))
    else:
        files = spark.createDataFrame([], StructType().add("region", "string").add("f", AREA_COLLECTION["features"].dataType.elementType))
    return files.select("region", *[f"f.properties.{c}" for c in AREA_PROPERTIES.names], "f.geometry")
