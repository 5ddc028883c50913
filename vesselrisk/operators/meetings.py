"""Vessels that apparently met at sea, and the groups that their meetings link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselrisk.operators.components import connected_components
from vesselrisk.session import checkpoint_dir
from vesselrisk.sinks.tables import stored

#: Days in a time slot, finest level first. Events longer than the last share one slot for all time.
SLOT_DAYS = (1, 16, 256)


def _in_slots(events: DataFrame) -> DataFrame:
    """`events` once for each time slot they touch: at most two on the level of their own length and on each coarser one."""
    def day(c):
        return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))

    first, last, top = day("from_ts"), day("to_ts"), len(SLOT_DAYS)
    level = F.coalesce(*[F.when(last - first <= days, F.lit(k)) for k, days in enumerate(SLOT_DAYS)], F.lit(top))

    def slots(k, days):
        touched = F.sequence(F.floor(first / days), F.floor(last / days))
        return F.when(F.col("level") <= k, F.transform(touched, lambda s: F.struct(F.lit(k).alias("at"), s.alias("slot"))))

    always = F.array(F.struct(F.lit(top).alias("at"), F.lit(0).cast("long").alias("slot")))
    return events.withColumn("level", level).select("*", F.inline(F.flatten(F.array_compact(F.array(*map(slots, range(top), SLOT_DAYS), always)))))


def numbered_vessels(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events that can be part of a meeting, with a number in place of the long vessel id, and the table of both.

    Vessels that meet in busy waters form very many pairs, so what a pair takes up matters."""
    known = stored(events.where(
        "vessel_id is not null and start_ts is not null and lon is not null and lat is not null and event_type != 'gap'").select(
        "region", "vessel_id", "event_type", "lon", "lat", "start_ts", "end_ts"), "seen")
    vessels = stored(known.select("vessel_id").distinct().withColumn("number", F.monotonically_increasing_id()), "vessels")
    return known.join(vessels, "vessel_id").drop("vessel_id").withColumnRenamed("number", "vessel_id"), vessels


def meetings(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of vessels (a < b) that met, with the earliest instant they shared.

    One has an encounter, the other any event but a gap, at the same time and within the region's buffer
    radius. Both sides meet on (region, grid cell, time slot): cells are as wide as the radius and
    encounters are copied to the eight around theirs, so only events close in place and time are compared.
    """
    known = events.where("vessel_id is not null and start_ts is not null and lon is not null and lat is not null and event_type != 'gap'")
    radius = catalog.select("region", "radius_deg", (F.greatest("radius_deg", F.lit(1e-4)) * 1.001).alias("width"))
    placed = _in_slots(known.join(F.broadcast(radius), "region").select(
        "region", "vessel_id", "event_type", "lon", "lat", "radius_deg", F.col("start_ts").alias("from_ts"),
        F.greatest("start_ts", "end_ts").alias("to_ts"),
        F.floor(F.col("lon") / F.col("width")).alias("x"), F.floor(F.col("lat") / F.col("width")).alias("y")))
    around = F.array(*[F.struct((F.col("x") + i).alias("near_x"), (F.col("y") + j).alias("near_y"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1)])
    e = placed.where("event_type = 'encounter'").select("*", F.inline(around)).alias("e")
    o = placed.alias("o")
    apart = F.sqrt((F.col("e.lon") - F.col("o.lon")) * (F.col("e.lon") - F.col("o.lon"))
                   + (F.col("e.lat") - F.col("o.lat")) * (F.col("e.lat") - F.col("o.lat")))
    met = e.join(o, (F.col("e.region") == F.col("o.region")) & (F.col("e.near_x") == F.col("o.x")) & (F.col("e.near_y") == F.col("o.y"))
                 & (F.col("e.at") == F.col("o.at")) & (F.col("e.slot") == F.col("o.slot"))
                 & (F.greatest("e.level", "o.level") == F.col("e.at")) & (F.col("e.vessel_id") != F.col("o.vessel_id"))
                 & (F.col("e.from_ts") <= F.col("o.to_ts")) & (F.col("o.from_ts") <= F.col("e.to_ts"))
                 & (apart <= F.col("e.radius_deg")))
    return (met.groupBy(F.least("e.vessel_id", "o.vessel_id").alias("a"), F.greatest("e.vessel_id", "o.vessel_id").alias("b"))
            .agg(F.min(F.greatest("e.from_ts", "o.from_ts")).alias("first_met")))


def meeting_groups(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per vessel that met another, with the group of all vessels linked to it by meetings.

    `events` are staged events, one row per region and id. A group is named after its lowest vessel id.
    """
    checkpoint_dir(events.sparkSession)
    numbered, vessels = numbered_vessels(events)
    met = stored(meetings(numbered, catalog), "meetings")
    # Each pair counts for both vessels; partial sums leave one row per vessel and task.
    own = (met.select(F.explode(F.array("a", "b")).alias("number"), "first_met").groupBy("number")
           .agg(F.count("*").alias("n_partners"), F.min("first_met").alias("first_met")))
    groups = connected_components(met).select(F.col("node").alias("number"), "component").join(vessels, "number")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"), F.min("vessel_id").alias("group_id"))
    return (groups.join(sizes, "component").join(own, "number")
            .select("vessel_id", "group_id", "group_size", "n_partners", "first_met"))


def _groups_sql() -> str:
    from vesselrisk.operators.spatial import ZONED_EVENTS_CTES

    return "with recursive " + ZONED_EVENTS_CTES + """,
lasting as materialized (
    select s.region, s.vessel_id, s.event_type, s.lon, s.lat, s.start_ts as t0,
           case when s.end_ts > s.start_ts then s.end_ts else s.start_ts end as t1, w.edge_buffer_km / 111 as radius
    from staged s join watch_regions w using (region)
    where s.vessel_id is not null and s.start_ts is not null and s.lon is not null and s.lat is not null and s.event_type <> 'gap'),
met as materialized (
    select e.vessel_id as a, o.vessel_id as b, greatest(e.t0, o.t0) as t
    from lasting e join lasting o on e.region = o.region and e.vessel_id <> o.vessel_id and e.t0 <= o.t1 and o.t0 <= e.t1
    where e.event_type = 'encounter' and sqrt((e.lon - o.lon) * (e.lon - o.lon) + (e.lat - o.lat) * (e.lat - o.lat)) <= e.radius),
links as materialized (
    select a, b, min(t) as t from (select a, b, t from met union all select b, a, t from met) group by a, b),
reach as (select a, b from links union select r.a, l.b from reach r join links l on l.a = r.b),
groups as (select a as vessel_id, min(b) as group_id from reach group by a)
select g.vessel_id, g.group_id, count(*) over (partition by g.group_id) as group_size, o.n_partners, o.first_met
from groups g join (select a, count(*) as n_partners, min(t) as first_met from links group by a) o on o.a = g.vessel_id
"""


# Reference SQL (DuckDB, over the input tables registered as views): every encounter against every event.
MEETING_GROUPS_SQL = _groups_sql()
