"""The events behind every rule flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesselrisk.operators.marts import NEAR
from vesselrisk.operators.rules import RULE_DARK, RULE_ENCOUNTER, RULE_GAP, RULE_INSIDE, RULE_LOITERING


def _reappearances(zoned: DataFrame) -> DataFrame:
    """Gaps near an area with the earliest later start of another event of the vessel at that area."""
    near = zoned.where(F.col("mpa_id").isNotNull() & F.col("proximity_zone").isin(*NEAR))
    is_gap = F.col("event_type") == "gap"
    at = F.when(is_gap, F.col("end_ts")).otherwise(F.col("start_ts"))
    # From the latest time back: the last event start seen so far is the earliest one after a gap's end.
    back = (Window.partitionBy("region", "vessel_id", "mpa_id").orderBy(F.desc("at"), "is_gap")
            .rowsBetween(Window.unboundedPreceding, 0))
    timed = near.select("*", at.alias("at"), is_gap.alias("is_gap")).where("at is not null")
    seen = timed.withColumn("reappeared_ts", F.min(F.when(~F.col("is_gap"), F.col("start_ts"))).over(back))
    return seen.where("is_gap and reappeared_ts is not null").drop("at", "is_gap")


def flag_evidence(zoned: DataFrame) -> DataFrame:
    """One row per vessel, flag and event that counts towards the flag."""
    known = zoned.where(F.col("vessel_id").isNotNull())
    inside, kind = F.col("proximity_zone") == "inside", F.col("event_type")
    flags = F.array_compact(F.array(
        F.when(inside, RULE_INSIDE.name), F.when(kind == "gap", RULE_GAP.name),
        F.when(inside & (kind == "encounter"), RULE_ENCOUNTER.name),
        F.when(inside & (kind == "loitering"), RULE_LOITERING.name)))
    direct = known.select("*", F.explode(flags).alias("flag"), F.lit(None).cast("timestamp_ntz").alias("reappeared_ts"))
    dark = _reappearances(known).withColumn("flag", F.lit(RULE_DARK.name))
    return direct.unionByName(dark).select(
        "region", "vessel_id", "flag", "event_id", "event_type", "start_ts", "end_ts", "lon", "lat", "mpa_id",
        "proximity_zone", "reappeared_ts")


def _evidence_sql() -> str:
    from vesselrisk.operators.spatial import ZONED_EVENTS_CTES

    columns = "event_id, event_type, start_ts, end_ts, lon, lat, mpa_id, proximity_zone"
    direct = "\nunion all\n".join(
        f"select region, vessel_id, '{rule.name}' as flag, {columns}, cast(null as timestamp) as reappeared_ts "
        f"from zoned where vessel_id is not null and {test}"
        for rule, test in (
            (RULE_INSIDE, "proximity_zone = 'inside'"), (RULE_GAP, "event_type = 'gap'"),
            (RULE_ENCOUNTER, "event_type = 'encounter' and proximity_zone = 'inside'"),
            (RULE_LOITERING, "event_type = 'loitering' and proximity_zone = 'inside'")))
    return "with " + ZONED_EVENTS_CTES + f""",
near as (
    select * from zoned where vessel_id is not null and mpa_id is not null and proximity_zone in ('inside', 'edge')),
back as (
    select g.region, g.event_id, min(e.start_ts) as reappeared_ts
    from near g join near e on e.region = g.region and e.vessel_id = g.vessel_id and e.mpa_id = g.mpa_id
    where g.event_type = 'gap' and e.event_type <> 'gap' and e.start_ts >= g.end_ts
    group by g.region, g.event_id)
{direct}
union all
select region, vessel_id, '{RULE_DARK.name}' as flag, {columns}, reappeared_ts
from near join back using (region, event_id)
"""


# Reference SQL (DuckDB, over the input tables registered as views).
FLAG_EVIDENCE_SQL = _evidence_sql()
