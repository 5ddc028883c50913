"""Selecting what each region asks for from global inputs, and the landing ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_events(raw: DataFrame) -> DataFrame:
    """Staged events as one global set keyed by event id, whatever their region tag: for an
    id with several rows the latest `fetched_at` wins (a window group limit per id)."""
    from vesselrisk.operators.staging import newest_copy_order, stage_events

    w = Window.partitionBy("id").orderBy(*newest_copy_order()[:3], F.desc("region"), *newest_copy_order()[3:])
    one = raw.where(F.col("id").isNotNull()).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return stage_events(one)


def extract_region_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(region, event) pairs where the event lies in the region's closed box, starts on a
    date within its range and has one of its event types.  The region table is the fixed,
    broadcast side of a range join."""
    located = events.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("start_ts").isNotNull())
    r = F.broadcast(catalog.select("region", "min_lon", "min_lat", "max_lon", "max_lat", "date_start", "date_end",
                                   "event_types").alias("r"))
    e = located.select("event_id", "event_type", "start_ts", "lon", "lat").alias("e")
    day = F.to_date(F.col("e.start_ts"))
    j = e.join(
        r,
        F.col("e.lon").between(F.col("r.min_lon"), F.col("r.max_lon"))
        & F.col("e.lat").between(F.col("r.min_lat"), F.col("r.max_lat"))
        & day.between(F.col("r.date_start"), F.col("r.date_end"))
        & F.array_contains(F.col("r.event_types"), F.col("e.event_type")),
    )
    return j.select("r.region", "e.event_id", "e.event_type", "e.start_ts")


def vessel_identity(registry: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Registry records of the vessels seen in events (exact id match), every record kept."""
    wanted = (
        raw_events.where(F.col("id").isNotNull() & F.col("vessel.id").isNotNull())
        .select(F.col("vessel.id").alias("vessel_id"))
        .distinct()
    )
    return registry.join(wanted, "vessel_id", "left_semi")


def wanted_datasets(regions: DataFrame) -> DataFrame:
    """(region, dataset) pairs a full landing needs: each event type, effort and areas."""
    events = regions.select("region", F.explode("event_types").alias("t")).select(
        "region", F.concat(F.lit("events:"), F.col("t")).alias("dataset")
    )
    fixed = regions.select("region", F.explode(F.array(F.lit("fishing_effort"), F.lit("protected_areas")))
                           .alias("dataset"))
    return events.unionByName(fixed).distinct()


def missing_landings(regions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Wanted (region, dataset) pairs with no ledger row yet; repeated landings count as landed."""
    return wanted_datasets(regions).join(ledger.select("region", "dataset"), ["region", "dataset"], "left_anti")


# Reference SQL (DuckDB, over the input tables registered as views) for the jobs above.
VESSEL_IDENTITY_SQL = """
select * from vessel_registry
where vessel_id in (select vessel.id from raw_vessel_events where id is not null and vessel.id is not null)
"""

INCREMENTAL_INGEST_SQL = """
with wanted as (
    select region, 'events:' || unnest(event_types) as dataset from watch_regions
    union select region, 'fishing_effort' from watch_regions
    union select region, 'protected_areas' from watch_regions
)
select w.region, w.dataset from wanted w
where not exists (select 1 from landed_files l where l.region = w.region and l.dataset = w.dataset)
"""


def event_vessel_identity(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Each staged event with the registry record valid on the event's start date.

    Vessels are renamed and reflagged over time, so the record is picked by validity:
    valid_from <= start date and (valid_to is null or start date <= valid_to).  An
    equi-join on vessel_id with the range as a filter; a vessel has only a few records,
    so the join fans out little even for a vessel holding many events.  Events without a
    matching record keep null registry columns; overlapping records pick the latest
    valid_from (a `max_by` aggregate per event).
    """
    e = events.select("region", "event_id", "vessel_id", "start_ts", F.to_date("start_ts").alias("day"))
    reg = registry.select("vessel_id", "valid_from", "valid_to", "ssvid", "imo", "ship_name", "callsign",
                          F.col("flag").alias("registry_flag"), "gear_type", "vessel_type")
    j = e.join(reg, (e["vessel_id"] == reg["vessel_id"]) & (reg["valid_from"] <= e["day"])
               & (reg["valid_to"].isNull() | (e["day"] <= reg["valid_to"])), "left")
    rec = F.struct("valid_from", "ssvid", "imo", "ship_name", "callsign", "registry_flag", "gear_type",
                   "vessel_type")
    picked = j.groupBy("region", "event_id", e["vessel_id"].alias("vessel_id"), "start_ts").agg(
        F.max_by(rec, F.struct("valid_from", "ssvid")).alias("r"))
    return picked.select("region", "event_id", "vessel_id", "start_ts", "r.*")


def _extract_events_sql() -> str:
    from vesselrisk.operators.staging import UTC_TEXT_SQL

    return f"""
with g as (
    select * from (
        select id as event_id, event_type, {UTC_TEXT_SQL.format(c='"start"')} as start_ts,
               position.lon as lon, position.lat as lat,
               row_number() over (partition by id
                                  order by fetched_at desc, "end" desc nulls last, start desc nulls last,
                                           region desc, type desc nulls last, event_type desc,
                                           to_json(position) desc nulls last, to_json(vessel) desc nulls last) as rn
        from raw_vessel_events where id is not null)
    where rn = 1)
select w.region, g.event_id, g.event_type, g.start_ts
from g join watch_regions w
  on g.lon between w.bbox[1] and w.bbox[3] and g.lat between w.bbox[2] and w.bbox[4]
 and cast(g.start_ts as date) between w.date_start and w.date_end
 and list_contains(w.event_types, g.event_type)
where g.lon is not null and g.lat is not null and g.start_ts is not null
"""


EXTRACT_REGION_EVENTS_SQL = _extract_events_sql()


def _event_identity_sql() -> str:
    from vesselrisk.operators.spatial import ZONED_EVENTS_CTES

    return "with " + ZONED_EVENTS_CTES + """
select e.region, e.event_id, e.vessel_id, e.start_ts,
       arg_max(struct_pack(valid_from := r.valid_from, ssvid := r.ssvid, imo := r.imo, ship_name := r.ship_name,
                           callsign := r.callsign, registry_flag := r.flag, gear_type := r.gear_type,
                           vessel_type := r.vessel_type),
               struct_pack(a := r.valid_from, b := r.ssvid)) as rec
from staged e left join vessel_registry r
  on r.vessel_id = e.vessel_id and r.valid_from <= cast(e.start_ts as date)
 and (r.valid_to is null or cast(e.start_ts as date) <= r.valid_to)
group by e.region, e.event_id, e.vessel_id, e.start_ts
"""


EVENT_VESSEL_IDENTITY_SQL = ("select region, event_id, vessel_id, start_ts, rec.valid_from as valid_from, "
                             "rec.ssvid as ssvid, rec.imo as imo, rec.ship_name as ship_name, "
                             "rec.callsign as callsign, rec.registry_flag as registry_flag, "
                             "rec.gear_type as gear_type, rec.vessel_type as vessel_type from ("
                             + _event_identity_sql() + ")")
