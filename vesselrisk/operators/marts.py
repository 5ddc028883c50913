"""Per-vessel aggregates over zoned events and effort: the mart, dark-then-reappear and features.

Every aggregate is a hash aggregate with map-side partial aggregation, so a vessel that
holds a large share of all rows is pre-aggregated in every task before its single
shuffle key is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAR = ("inside", "edge")
COUNT_COLUMNS = [
    "events_inside",
    "events_edge",
    "events_outside",
    "gap_event_count",
    "encounter_count_inside",
    "loitering_count_inside",
]


def effort_totals(effort: DataFrame) -> DataFrame:
    """Total fishing hours per (region, vessel); null hours add nothing, all-null gives null."""
    return (
        effort.where(F.col("vessel_id").isNotNull())
        .groupBy("region", "vessel_id")
        .agg(F.sum(F.col("hours").cast("double")).alias("total_fishing_hours"))
    )


def monthly_effort(effort: DataFrame) -> DataFrame:
    """Fishing hours and report rows per (region, vessel, month, coarse cell)."""
    return (
        effort.where(F.col("vessel_id").isNotNull())
        .groupBy("region", "vessel_id", "report_month", "lat", "lon")
        .agg(F.sum(F.col("hours").cast("double")).alias("fishing_hours"), F.count(F.lit(1)).alias("report_rows"))
    )


def zone_type_counts(zoned: DataFrame) -> DataFrame:
    """Event counts per (region, vessel, zone, event type); events without a vessel are dropped."""
    return (
        zoned.where(F.col("vessel_id").isNotNull())
        .groupBy("region", "vessel_id", "proximity_zone", "event_type")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def zone_pivot(zoned: DataFrame) -> DataFrame:
    """Six conditional counts per (region, vessel) in one aggregate."""
    z = F.col("proximity_zone")
    t = F.col("event_type")
    return (
        zoned.where(F.col("vessel_id").isNotNull())
        .groupBy("region", "vessel_id")
        .agg(
            F.count_if(z == "inside").alias("events_inside"),
            F.count_if(z == "edge").alias("events_edge"),
            F.count_if(z == "outside").alias("events_outside"),
            F.count_if(t == "gap").alias("gap_event_count"),
            F.count_if((t == "encounter") & (z == "inside")).alias("encounter_count_inside"),
            F.count_if((t == "loitering") & (z == "inside")).alias("loitering_count_inside"),
        )
    )


def vessel_effort_mart(zoned: DataFrame, effort: DataFrame) -> DataFrame:
    """Hours and zone/type counts per (region, vessel) present in effort or zoned events; missing measures 0."""
    hours = effort_totals(effort)
    counts = zone_pivot(zoned)
    mart = hours.join(counts, ["region", "vessel_id"], "full")
    return mart.select(
        "region",
        "vessel_id",
        F.coalesce("total_fishing_hours", F.lit(0.0)).alias("total_fishing_hours"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
    )


def dark_then_reappear(zoned: DataFrame) -> DataFrame:
    """Gaps inside or near an area after which the vessel shows up again at the same area.

    A gap qualifies when the same (region, vessel, area) has a non-gap inside/edge event
    starting at or after the gap's end.  That is "end <= latest such start", so the latest
    start per (region, vessel, area) is aggregated first and joined back to the gaps:
    no pairwise comparison of events.
    """
    near = zoned.where(
        F.col("vessel_id").isNotNull() & F.col("mpa_id").isNotNull() & F.col("proximity_zone").isin(*NEAR)
    )
    keys = ["region", "vessel_id", "mpa_id"]
    latest = (
        near.where(F.col("event_type") != "gap")
        .groupBy(*keys)
        .agg(F.max("start_ts").alias("latest_start"))
    )
    gaps = near.where((F.col("event_type") == "gap") & F.col("end_ts").isNotNull()).select(*keys, "end_ts")
    return (
        gaps.join(latest, keys)
        .where(F.col("end_ts") <= F.col("latest_start"))
        .groupBy("region", "vessel_id")
        .agg(F.count(F.lit(1)).alias("dark_then_reappear_count"))
    )


def vessel_features(mart: DataFrame, dark: DataFrame) -> DataFrame:
    """The eight-number feature row per (region, vessel) read by the rules and the forest."""
    f = mart.join(dark, ["region", "vessel_id"], "left")
    return f.select(
        "region",
        "vessel_id",
        "total_fishing_hours",
        *COUNT_COLUMNS,
        F.coalesce("dark_then_reappear_count", F.lit(0)).cast("bigint").alias("dark_then_reappear_count"),
    )


def latest_near_event(zoned: DataFrame) -> DataFrame:
    """Each vessel's most recent inside/edge event; ties go to the lowest event_id and a null
    start loses to any other.  A window group limit: tasks keep one row per vessel before the shuffle."""
    near = zoned.where(F.col("vessel_id").isNotNull() & F.col("proximity_zone").isin(*NEAR))
    newest = Window.partitionBy("region", "vessel_id").orderBy(F.desc_nulls_last("start_ts"), "event_id")
    return near.withColumn("turn", F.row_number().over(newest)).where("turn = 1").select(
        "region", "vessel_id", "event_id", "start_ts", "lon", "lat", "mpa_id", "proximity_zone"
    )


def effort_in_areas(effort: DataFrame, centres_inside: DataFrame, names: DataFrame) -> DataFrame:
    """Fishing hours and vessels per region, protected area and month.

    `centres_inside` lists the areas that hold each effort cell centre (region, lon, lat, mpa_id); a
    report in overlapping areas counts for each.
    """
    named = effort.where(F.col("vessel_id").isNotNull()).join(centres_inside, ["region", "lon", "lat"])
    months = named.groupBy("region", "mpa_id", "report_month").agg(
        F.sum("hours").alias("fishing_hours"), F.countDistinct("vessel_id").alias("n_vessels"))
    return months.join(names, ["region", "mpa_id"]).select(
        "region", "mpa_id", "report_month", "mpa_name", "iucn_category", "fishing_hours", "n_vessels")


# Reference SQL (DuckDB, over the input tables registered as views) for the effort jobs.
EFFORT_TOTALS_SQL = """
select region, vessel_id, sum(hours) as total_fishing_hours
from raw_effort_reports where vessel_id is not null
group by region, vessel_id
"""

MONTHLY_EFFORT_SQL = """
select region, vessel_id, report_month, lat, lon, sum(hours) as fishing_hours, count(*) as report_rows
from raw_effort_reports where vessel_id is not null
group by region, vessel_id, report_month, lat, lon
"""


# Reference SQL for the zone-dependent marts, built on the brute-force zoning above.
_MART_CTES = """,
zone_counts as (
    select region, vessel_id,
           count_if(proximity_zone = 'inside') as events_inside, count_if(proximity_zone = 'edge') as events_edge,
           count_if(proximity_zone = 'outside') as events_outside, count_if(event_type = 'gap') as gap_event_count,
           count_if(event_type = 'encounter' and proximity_zone = 'inside') as encounter_count_inside,
           count_if(event_type = 'loitering' and proximity_zone = 'inside') as loitering_count_inside
    from zoned where vessel_id is not null group by region, vessel_id),
hours as (
    select region, vessel_id, sum(hours) as h from raw_effort_reports where vessel_id is not null
    group by region, vessel_id),
mart as (
    select coalesce(p.region, h.region) as region, coalesce(p.vessel_id, h.vessel_id) as vessel_id,
           coalesce(h.h, 0.0) as total_fishing_hours,
           coalesce(p.events_inside, 0) as events_inside, coalesce(p.events_edge, 0) as events_edge,
           coalesce(p.events_outside, 0) as events_outside, coalesce(p.gap_event_count, 0) as gap_event_count,
           coalesce(p.encounter_count_inside, 0) as encounter_count_inside,
           coalesce(p.loitering_count_inside, 0) as loitering_count_inside
    from zone_counts p full join hours h on p.region = h.region and p.vessel_id = h.vessel_id),
near as (
    select * from zoned
    where vessel_id is not null and mpa_id is not null and proximity_zone in ('inside', 'edge')),
latest as (
    select region, vessel_id, mpa_id, max(start_ts) as latest_start from near where event_type <> 'gap'
    group by region, vessel_id, mpa_id),
dark as (
    select g.region, g.vessel_id, count(*) as dark_then_reappear_count
    from near g join latest l on l.region = g.region and l.vessel_id = g.vessel_id and l.mpa_id = g.mpa_id
    where g.event_type = 'gap' and g.end_ts is not null and g.end_ts <= l.latest_start
    group by g.region, g.vessel_id),
features as (
    select m.*, coalesce(d.dark_then_reappear_count, 0) as dark_then_reappear_count
    from mart m left join dark d on d.region = m.region and d.vessel_id = m.vessel_id)
"""


def _mart_sql(select: str) -> str:
    from vesselrisk.operators.spatial import ZONED_EVENTS_CTES

    return "with " + ZONED_EVENTS_CTES + _MART_CTES + select


ZONE_TYPE_COUNTS_SQL = _mart_sql("""
select region, vessel_id, proximity_zone, event_type, count(*) as n_events
from zoned where vessel_id is not null group by all
""")

ZONE_PIVOT_SQL = _mart_sql("select * from zone_counts")

DARK_THEN_REAPPEAR_SQL = _mart_sql("select * from dark")

VESSEL_EFFORT_MART_SQL = _mart_sql("select * from mart")

VESSEL_FEATURES_SQL = _mart_sql("select * from features")

LATEST_NEAR_EVENT_SQL = _mart_sql("""
select region, vessel_id, event_id, start_ts, lon, lat, mpa_id, proximity_zone from (
    select *, row_number() over (partition by region, vessel_id
                                 order by start_ts desc nulls last, event_id) as rn
    from zoned where vessel_id is not null and proximity_zone in ('inside', 'edge'))
where rn = 1
""")
