"""Vessels that broadcast another name or flag than their registry record says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _levelled(c) -> F.Column:
    """Text in upper case with single spaces and none around it; blank text is null. No-break spaces count as spaces."""
    text = F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.when(text != "", text)


def identity_conflicts(events: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per region, vessel, registry record and broadcast identity that differ in name or flag.

    `events` are staged events, one row per region and id. An event is held against the record of its own day,
    the latest where several hold; a missing name or flag on either side never differs. Events are counted per day
    and identity before they meet the registry, so a vessel with very many events weighs no more than its days.
    """
    days = (events.where("vessel_id is not null and start_ts is not null")
            .groupBy("region", "vessel_id", F.to_date("start_ts").alias("day"), _levelled("vessel_name").alias("broadcast_name"),
                     _levelled("vessel_flag").alias("broadcast_flag"))
            .agg(F.count("*").alias("n"), F.min("start_ts").alias("first_ts"), F.max("start_ts").alias("last_ts")))
    records = registry.select("vessel_id", "valid_from", "valid_to", F.struct(
        "valid_from", F.col("ship_name").alias("registry_name"), F.col("flag").alias("registry_flag")).alias("record"))
    keys = ["region", "vessel_id", "day", "broadcast_name", "broadcast_flag"]
    held = (days.join(records, "vessel_id").where("valid_from <= day and (valid_to is null or day <= valid_to)")
            .groupBy(*keys).agg(F.max("record").alias("record"), *[F.first(c).alias(c) for c in ("n", "first_ts", "last_ts")]))

    def differs(name):
        return F.coalesce(F.col(f"broadcast_{name}") != _levelled(f"registry_{name}"), F.lit(False)).alias(f"{name}_differs")

    judged = held.select(*keys, "record.*", "n", "first_ts", "last_ts").select("*", differs("name"), differs("flag"))
    return (judged.where("name_differs or flag_differs")
            .groupBy("region", "vessel_id", "valid_from", "broadcast_name", "broadcast_flag", "registry_name", "registry_flag",
                     "name_differs", "flag_differs")
            .agg(F.sum("n").alias("n_events"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def _conflicts_sql() -> str:
    from vesselrisk.operators.staging import UTC_TEXT_SQL

    def levelled(c):
        return f"nullif(upper(trim(regexp_replace({c}, '[\\s\\p{{Z}}]+', ' ', 'g'))), '')"

    start = UTC_TEXT_SQL.format(c='"start"')
    return f"""
with newest as (
    select region, id, vessel, {start} as start_ts from raw_vessel_events where id is not null
    qualify row_number() over (partition by region, id order by fetched_at desc, "end" desc nulls last, start desc nulls last,
                               type desc nulls last, to_json(position) desc nulls last, to_json(vessel) desc nulls last) = 1),
held as (
    select e.region, e.id, e.start_ts, r.vessel_id, r.valid_from, r.ship_name as registry_name, r.flag as registry_flag,
           {levelled('e.vessel.name')} as broadcast_name, {levelled('e.vessel.flag')} as broadcast_flag
    from newest e join vessel_registry r on r.vessel_id = e.vessel.id and cast(e.start_ts as date) >= r.valid_from
                                        and (r.valid_to is null or cast(e.start_ts as date) <= r.valid_to)
    qualify row_number() over (partition by e.region, e.id order by r.valid_from desc) = 1),
judged as (
    select *, coalesce(broadcast_name <> {levelled('registry_name')}, false) as name_differs,
           coalesce(broadcast_flag <> {levelled('registry_flag')}, false) as flag_differs
    from held)
select region, vessel_id, valid_from, broadcast_name, broadcast_flag, registry_name, registry_flag, name_differs, flag_differs,
       count(*) as n_events, min(start_ts) as first_ts, max(start_ts) as last_ts
from judged where name_differs or flag_differs group by all
"""


# Reference SQL (DuckDB, over the input tables registered as views).
IDENTITY_CONFLICTS_SQL = _conflicts_sql()
