"""Time parsing, region helpers, sinks, landing readers, feeds and argument checks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vesselrisk.functions.times import utc_ntz
from vesselrisk.operators.simplify import douglas_peucker, simplify_polygons
from vesselrisk.sinks.landing import land_missing
from vesselrisk.sinks.tables import replace_regions
from vesselrisk.sources import landing
from vesselrisk.sources.regions import bbox_polygon, month_ranges
from vesselrisk.sources.tables import Tables


def test_utc_parsing_ignores_session_zone(spark):
    texts = ["2025-02-27T15:47:00.000Z", "2025-03-15 22:04:00", "2025-04-01T01:10:00+02:00", "n/a", "", None]
    want = [dt.datetime(2025, 2, 27, 15, 47), dt.datetime(2025, 3, 15, 22, 4), dt.datetime(2025, 3, 31, 23, 10),
            None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(utc_ntz(F.col("s"))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == want


def test_month_ranges_and_box(spark):
    regions = spark.createDataFrame(
        [("a", [12.5, -40.0, 17.0, -36.5], dt.date(2022, 11, 9), dt.date(2023, 2, 3)),
         ("b", [0.0, 0.0, 1.0, 1.0], dt.date(2023, 6, 7), dt.date(2023, 6, 7))],
        "region string, bbox array<double>, date_start date, date_end date")
    got = sorted((r[0], r[1], r[2]) for r in month_ranges(regions).collect())
    assert got == [("a", dt.date(2022, 11, 9), dt.date(2022, 11, 30)), ("a", dt.date(2022, 12, 1), dt.date(2022, 12, 31)),
                   ("a", dt.date(2023, 1, 1), dt.date(2023, 1, 31)), ("a", dt.date(2023, 2, 1), dt.date(2023, 2, 3)),
                   ("b", dt.date(2023, 6, 7), dt.date(2023, 6, 7))]
    box = {r["region"]: r for r in bbox_polygon(regions).collect()}
    assert box["b"]["ring"] == [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    assert json.loads(box["b"]["geojson"]) == {"type": "Polygon", "coordinates": [box["b"]["ring"]]}


def test_replace_regions_is_idempotent_and_clears(spark, tmp_path):
    path = str(tmp_path / "t")
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "region string, v int")
    old.write.partitionBy("region").parquet(path)
    for _ in range(2):
        new = spark.read.parquet(path).where("region = 'a'").withColumn("v", F.col("v") + 10)
        replace_regions(new.unionByName(spark.createDataFrame([("b", 99)], "region string, v int")).where("v > 50"),
                        path, ["a", "c"])
    got = sorted((r["region"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("b", 2)]


def test_a_failing_write_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    old = spark.createDataFrame([("a", 1), ("b", 2)], "region string, v int")
    for path in ("plain", str(tmp_path / "with space")):
        old.write.partitionBy("region").parquet(path if path != "plain" else str(tmp_path / path))
        path = path if path != "plain" else str(tmp_path / path)
        broken = spark.read.parquet(path).withColumn("v", F.raise_error(F.lit("made-up failure")).cast("int"))
        with pytest.raises(Exception, match="made-up failure"):
            replace_regions(broken, path, ["a"])
        assert sorted(map(tuple, spark.read.parquet(path).select("region", "v").collect())) == [("a", 1), ("b", 2)]
        replace_regions(spark.read.parquet(path).withColumn("v", F.col("v") + 5), path, ["a"])
        assert sorted(map(tuple, spark.read.parquet(path).select("region", "v").collect())) == [("a", 6), ("b", 2)]


def test_a_second_landing_finds_nothing_to_do(spark, tmp_path):
    tables, out = Tables(spark, data_dir("sf0.001")), str(tmp_path)
    first = land_missing(tables, out).collect()
    assert len(first) > 0 and land_missing(tables, out).count() == 0
    ledger = spark.read.parquet(out + "/landed_files.parquet").collect()
    assert sorted((r["region"], r["dataset"]) for r in ledger) == sorted(map(tuple, first))
    events = [(r["region"], r["dataset"]) for r in first if r["dataset"].startswith("events:")]
    landed = spark.read.parquet(out + "/events").groupBy("region", "dataset").count().collect()
    raw = {(r["region"], "events:" + r["event_type"]): r["count"]
           for r in tables.raw_vessel_events.groupBy("region", "event_type").count().collect()}
    assert {(r["region"], r["dataset"]): r["count"] for r in landed} == {k: raw[k] for k in events if k in raw} != {}
    assert all((r["size_bytes"] > 0) == ((r["region"], r["dataset"]) in raw) for r in ledger if "events" in r["dataset"])


def test_landing_readers_tag_from_paths(spark, tmp_path):
    root = tmp_path / "events"
    good = root / "region=north" / "event_type=gap"
    good.mkdir(parents=True)
    # Made-up landed records: one complete, one with an extra field, one malformed line.
    (good / "part-0.json").write_text(
        json.dumps({"id": "e1", "type": "gap", "start": "2025-01-01T00:00:00Z", "end": None,
                    "position": {"lat": 1.0, "lon": 2.0}, "vessel": {"id": "v1"}}) + "\n"
        + json.dumps({"id": "e2", "extra": 5}) + "\n" + "{not json\n")
    got = landing.scan_events(spark, str(root)).collect()
    assert len(got) == 3
    assert {r["region"] for r in got} == {"north"} and {r["event_type"] for r in got} == {"gap"}
    assert sum(r["id"] is None for r in got) == 1
    eff = tmp_path / "effort" / "region=south"
    eff.mkdir(parents=True)
    (eff / "part-0").write_text(json.dumps([{"report_month": "2025-01", "vessel_id": "v", "hours": 1.5},
                                            {"report_month": "2025-01", "vessel_id": "v", "hours": 1.5}]))
    e = landing.scan_effort(spark, str(tmp_path / "effort")).collect()
    assert [(r["region"], r["hours"]) for r in e] == [("south", 1.5), ("south", 1.5)]
    assert landing.scan_effort(spark, str(tmp_path / "missing")).count() == 0
    for k, sites in enumerate(([7, None], [8])):
        folder = tmp_path / "areas" / "region=south"
        folder.mkdir(parents=True, exist_ok=True)
        square = {"type": "Polygon", "coordinates": [[[0, 0], [1.5, 0], [1.5, 1], [0, 0]]]}
        (folder / f"part-{k}.json").write_text(json.dumps({"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"site_id": site, "site_name": "Made-up bay"}, "geometry": square} for site in sites]}))
    areas = landing.scan_polygons(spark, str(tmp_path / "areas")).collect()
    assert sorted((r["region"], r["site_id"] or 0, r["site_name"], r["layer"]) for r in areas) == [
        ("south", k, "Made-up bay", None) for k in (0, 7, 8)]
    assert all(json.loads(r["geometry"]) == square for r in areas)
    assert landing.scan_polygons(spark, str(tmp_path / "missing")).count() == 0


def test_simplify_laws(spark):
    import numpy as np

    t = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    ring = np.c_[10 + 0.5 * np.cos(t) + 0.0004 * np.sin(37 * t), 50 + 0.5 * np.sin(t)]
    ring = np.vstack([ring, ring[:1]])
    keep = douglas_peucker(ring, 0.001)
    assert keep[0] == 0 and keep[-1] == len(ring) - 1 and len(keep) < len(ring)
    geom = json.dumps({"type": "Polygon", "coordinates": [ring.tolist(), [[10, 50], [10.001, 50], [10, 50.001], [10, 50]]]})
    areas = spark.createDataFrame([(1, "x", "I", "1", "wdpa", 2000, geom), (1, "x", "I", "1", "wdpa", 2000, geom)],
                                  "site_id long, site_name string, iucn_cat string, marine string, layer string, "
                                  "status_year int, geometry string")
    got = sorted(simplify_polygons(areas).collect(), key=lambda r: r["ring_index"])
    assert [r["ring_index"] for r in got] == [0, 1]
    outer, tiny = got
    assert outer["ring"][0] == outer["ring"][-1] and outer["n_out"] <= outer["n_in"] == 401
    assert tiny["n_out"] == tiny["n_in"] == 4
