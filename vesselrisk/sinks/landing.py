"""Landing of the datasets that regions still lack, with a ledger of what has landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselrisk.operators.polygons import region_shapes
from vesselrisk.operators.staging import site_id_text
from vesselrisk.schemas import LANDED_FILES
from vesselrisk.session import table_path
from vesselrisk.sinks.tables import append_rows, folder_size, path_exists
from vesselrisk.sources.extract import missing_landings
from vesselrisk.sources.regions import region_catalog
from vesselrisk.sources.tables import Tables


def _datasets(tables: Tables) -> dict[str, DataFrame]:
    """Rows of every kind of dataset, tagged with region and dataset."""
    areas = tables.protected_areas.withColumn("mpa_id", site_id_text(F.col("site_id")))
    wanted = region_shapes(region_catalog(tables.watch_regions), tables.protected_areas).select("region", "mpa_id").distinct()
    return {
        "events": tables.raw_vessel_events.withColumn("dataset", F.concat(F.lit("events:"), "event_type")),
        "fishing_effort": tables.raw_effort_reports.withColumn("dataset", F.lit("fishing_effort")),
        "protected_areas": areas.join(wanted, "mpa_id").drop("mpa_id").withColumn("dataset", F.lit("protected_areas")),
    }


def land_missing(tables: Tables, out: str) -> DataFrame:
    """Land every (region, dataset) pair that no ledger lists yet, then record it; returns the pairs.

    Data goes to `out/<kind>`, partitioned by region and dataset, and new ledger rows to
    `out/landed_files.parquet`.  A pair is recorded only after its files are complete; one that was cut
    short lands again and replaces what it left.
    """
    spark, ledger_path = tables.spark, table_path(out, "landed_files")
    ledger = tables.landed_files
    if path_exists(spark, ledger_path):
        ledger = ledger.union(spark.read.schema(LANDED_FILES).parquet(ledger_path))
    pairs = [tuple(r) for r in missing_landings(tables.watch_regions, ledger).collect()]  # a few per configured region
    missing = spark.createDataFrame(pairs, "region string, dataset string")
    for kind, rows in _datasets(tables).items() if pairs else ():
        (rows.join(F.broadcast(missing), ["region", "dataset"])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("region", "dataset")
         .parquet(f"{out}/{kind}"))
    now, landed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), []
    for region, dataset in pairs:
        path = f"{out}/{dataset.partition(':')[0]}/region={region}/dataset={dataset.replace(':', '%3A')}"
        landed.append((region, dataset, path, now, folder_size(spark, path)))
    append_rows(spark.createDataFrame(landed, LANDED_FILES), ledger_path)
    return missing
