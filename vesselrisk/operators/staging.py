"""Staging: flatten and type the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselrisk.functions.times import utc_ntz


def stage_events(raw: DataFrame) -> DataFrame:
    """One typed row per raw event with an id; repeated rows stay, null vessels and positions stay."""
    return raw.where(F.col("id").isNotNull()).select(
        F.col("id").alias("event_id"),
        "region",
        "event_type",
        F.col("type").alias("source_type"),
        utc_ntz(F.col("start")).alias("start_ts"),
        utc_ntz(F.col("end")).alias("end_ts"),
        F.col("position.lat").alias("lat"),
        F.col("position.lon").alias("lon"),
        F.col("vessel.id").alias("vessel_id"),
        F.col("vessel.name").alias("vessel_name"),
        F.col("vessel.flag").alias("vessel_flag"),
        F.col("vessel.type").alias("vessel_type"),
    )


def newest_copy_order() -> list:
    """Order that puts the copy to keep first: latest `fetched_at`, then the row's own values
    (nulls last), so the pick never depends on partitioning."""
    return [F.desc("fetched_at"), *[F.desc_nulls_last(c) for c in ("end", "start", "type", "position", "vessel", "event_type")]]


def latest_fetch(raw: DataFrame) -> DataFrame:
    """One raw row per (region, id), the latest `fetched_at` winning.

    `row_number() = 1` over (region, id) is planned as a window group limit, so every task
    keeps one row per key before the shuffle; ids are near-unique, so no key is hot.
    """
    w = Window.partitionBy("region", "id").orderBy(*newest_copy_order())
    return raw.where(F.col("id").isNotNull()).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def staged_events_unique(raw: DataFrame) -> DataFrame:
    """Staged events keyed by (region, event_id): the input of zoning and everything after it."""
    return stage_events(latest_fetch(raw))


def stage_effort(raw: DataFrame) -> DataFrame:
    """Effort rows that name a vessel, with hours as double (null stays null)."""
    return raw.where(F.col("vessel_id").isNotNull()).select(
        "region", "vessel_id", F.col("hours").cast("double").alias("fishing_hours")
    )


def site_id_text(col: F.Column) -> F.Column:
    """Site id as plain decimal text."""
    return col.cast("bigint").cast("string")


def stage_mpas(areas: DataFrame) -> DataFrame:
    """Protected-area rows with a site id, renamed; repeated sites and null geometry stay."""
    return areas.where(F.col("site_id").isNotNull()).select(
        site_id_text(F.col("site_id")).alias("mpa_id"),
        F.col("site_name").alias("mpa_name"),
        F.col("iucn_cat").alias("iucn_category"),
        "layer",
        "geometry",
    )


# Reference SQL (DuckDB, over the input tables registered as views) for the staging jobs.
UTC_TEXT_SQL = """timezone('UTC', try_cast(case
    when regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?')
    then trim({c}) || '+00:00' else trim({c}) end as timestamptz))"""

STAGE_EVENTS_SQL = f"""
select id as event_id, region, event_type, type as source_type,
       {UTC_TEXT_SQL.format(c='"start"')} as start_ts,
       {UTC_TEXT_SQL.format(c='"end"')} as end_ts,
       position.lat as lat, position.lon as lon, vessel.id as vessel_id, vessel.name as vessel_name,
       vessel.flag as vessel_flag, vessel.type as vessel_type
from raw_vessel_events
where id is not null
"""

STAGE_EFFORT_SQL = """
select region, vessel_id, cast(hours as double) as fishing_hours
from raw_effort_reports where vessel_id is not null
"""

STAGE_MPAS_SQL = """
select cast(site_id as varchar) as mpa_id, site_name as mpa_name, iucn_cat as iucn_category, layer, geometry
from protected_areas where site_id is not null
"""
