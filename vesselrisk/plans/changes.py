"""What changed between two runs: whose flags were raised, cleared, strengthened or weakened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselrisk.operators import marts, spatial
from vesselrisk.operators.polygons import region_shapes
from vesselrisk.operators.rules import ALL_RULES
from vesselrisk.operators.staging import staged_events_unique
from vesselrisk.plans.pipeline import persist
from vesselrisk.sources.regions import region_catalog

EARLIER, CURRENT = 1, 2


def zoned_runs(regions: DataFrame, areas: DataFrame, earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Zoned events of both runs, with `runs` telling which of them hold the row (1, 2, or 3 for both).

    Most events are the same in both runs and are zoned once. Zoning tells events apart by id, so the
    two versions of a changed event carry `runs` in front of their id meanwhile. The merged events are written
    once: zoning reads them several times, and Spark 4.1 can misplace rows of a union in the same plan.
    """
    versions = staged_events_unique(earlier).withColumn("run", F.lit(EARLIER)).unionByName(
        staged_events_unique(current).withColumn("run", F.lit(CURRENT)))
    columns = [c for c in versions.columns if c != "run"]
    once = persist(versions.groupBy(*columns).agg(F.sum("run").cast("int").alias("runs")))
    catalog = region_catalog(regions)
    zoned = spatial.zone_events(once.withColumn("event_id", F.concat("runs", F.lit(":"), "event_id")).drop("runs"),
                                region_shapes(catalog, areas), catalog)
    return zoned.withColumn("runs", F.substring("event_id", 1, 1).cast("int")).withColumn("event_id", F.expr("substring(event_id, 3)"))


def flag_counts(zoned: DataFrame) -> DataFrame:
    """(region, vessel_id, flag, n) for every flag of every vessel, n being the count that raises it."""
    counts = marts.zone_pivot(zoned).join(marts.dark_then_reappear(zoned), ["region", "vessel_id"], "left")
    flags = F.array(*[F.struct(F.lit(r.name).alias("flag"), F.col(r.count_column).cast("long").alias("n")) for r in ALL_RULES])
    return counts.select("region", "vessel_id", F.inline(flags)).where("n > 0")


def run_changes(regions: DataFrame, areas: DataFrame, earlier: DataFrame, current: DataFrame) -> DataFrame:
    """One row per region, vessel and flag whose count differs between a run on the raw events `earlier` and one on `current`."""
    zoned = persist(zoned_runs(regions, areas, earlier, current))
    counts = [flag_counts(zoned.where(F.col("runs").bitwiseAND(run) != 0)).select(
        "region", "vessel_id", "flag", *[(F.col("n") if run == r else F.lit(0)).cast("long").alias(c)
                                         for r, c in ((EARLIER, "count_before"), (CURRENT, "count_after"))])
        for run in (EARLIER, CURRENT)]
    both = counts[0].union(counts[1]).groupBy("region", "vessel_id", "flag").agg(
        F.sum("count_before").alias("count_before"), F.sum("count_after").alias("count_after"))
    return both.where("count_before != count_after").withColumn("change", F.expr(
        "case when count_before = 0 then 'raised' when count_after = 0 then 'cleared' "
        "when count_after > count_before then 'more' else 'fewer' end"))
