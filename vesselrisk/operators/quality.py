"""Data checks on staged inputs and the mart: report failures, never drop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit("not_null").alias("check_name"), F.col(c).cast("bigint").alias("failures"))
        for c in cols
    ])).alias("r")).select("r.*")


def _unique(df: DataFrame, table: str, col: str, within: list[str]) -> DataFrame:
    dup = df.where(F.col(col).isNotNull()).groupBy(*within, col).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit("unique").alias("check_name"),
        "failures",
    )


def data_quality_report(events: DataFrame, effort: DataFrame, mpas: DataFrame, mart: DataFrame) -> DataFrame:
    """Nine checks as (table_name, column_name, check_name, failures).

    events: staged events before the one-per-(region, id) reduction; effort: raw effort
    rows; mpas: staged protected areas; mart: the vessel mart.  Event ids must be unique
    within a region; area ids across the layer.  Each table is scanned once for its
    not-null checks.
    """
    return (
        _not_null(events, "events", ["event_id", "event_type", "lat", "lon"])
        .unionByName(_not_null(effort, "effort", ["vessel_id"]))
        .unionByName(_not_null(mpas, "mpas", ["mpa_id"]))
        .unionByName(_not_null(mart, "mart", ["vessel_id"]))
        .unionByName(_unique(events, "events", "event_id", ["region"]))
        .unionByName(_unique(mpas, "mpas", "mpa_id", []))
    )


def event_quarantine(events: DataFrame) -> DataFrame:
    """Staged events failing a not-null check, with the names of the failed columns."""
    cols = ["event_id", "event_type", "lat", "lon"]
    failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return events.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)


def _quality_sql() -> str:
    from vesselrisk.operators.marts import _mart_sql

    return _mart_sql(""",
ev as (select id as event_id, region, event_type, position.lat as lat, position.lon as lon
       from raw_vessel_events where id is not null),
mp as (select cast(site_id as varchar) as mpa_id from protected_areas where site_id is not null)
select 'events' as table_name, 'event_id' as column_name, 'not_null' as check_name,
       count_if(event_id is null) as failures from ev
union all select 'events', 'event_type', 'not_null', count_if(event_type is null) from ev
union all select 'events', 'lat', 'not_null', count_if(lat is null) from ev
union all select 'events', 'lon', 'not_null', count_if(lon is null) from ev
union all select 'effort', 'vessel_id', 'not_null', count_if(vessel_id is null) from raw_effort_reports
union all select 'mpas', 'mpa_id', 'not_null', count_if(mpa_id is null) from mp
union all select 'mart', 'vessel_id', 'not_null', count_if(vessel_id is null) from mart
union all select 'events', 'event_id', 'unique', count(*) from (
    select region, event_id from ev where event_id is not null group by all having count(*) > 1)
union all select 'mpas', 'mpa_id', 'unique', count(*) from (
    select mpa_id from mp where mpa_id is not null group by all having count(*) > 1)
""".replace(",\nev as", "\n, ev as", 1))


# Reference SQL (DuckDB) for the nine checks.
DATA_QUALITY_REPORT_SQL = _quality_sql()
