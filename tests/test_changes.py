"""Meetings, broadcast identities and changes between runs on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vesselrisk.operators import marts, rules, staging
from vesselrisk.operators.identity import identity_conflicts
from vesselrisk.operators.meetings import meeting_groups, meetings, numbered_vessels
from vesselrisk.plans import changes, pipeline
from vesselrisk.sources.tables import Tables

T = dt.datetime
STAGED = ("region string, event_id string, event_type string, vessel_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
          "lon double, lat double, vessel_name string, vessel_flag string")


def staged(spark, rows):
    return spark.createDataFrame([(r[0], str(k), *r[1:]) for k, r in enumerate(rows)], STAGED)


def test_groups_follow_meetings_of_any_length_across_regions(spark):
    catalog = spark.createDataFrame([("north", 0.1), ("south", 0.1)], "region string, radius_deg double")
    day = T(2025, 6, 1)

    def at(region, kind, vessel, start, end=None, lon=5.0, lat=5.0):
        return region, kind, vessel, start, end, lon, lat, None, None

    rows = [
        # gull lies in port for two years; auk meets it near the end of that time, across a cell's border.
        at("north", "port_visit", "gull", day, T(2027, 6, 1), lon=5.09),
        at("north", "encounter", "auk", T(2027, 5, 30, 12), T(2027, 5, 30, 13)),
        # auk meets tern elsewhere, in the very moment that tern arrives.
        at("south", "encounter", "auk", day, T(2025, 6, 1, 6), lon=-3.0), at("south", "fishing", "tern", T(2025, 6, 1, 6), lon=-3.0),
        # Too far, too late, a gap, no encounter on either side, no vessel; an end before the start counts as none.
        at("north", "fishing", "far", T(2027, 5, 30, 12), lon=5.0, lat=5.11), at("north", "fishing", "late", T(2027, 5, 30, 14)),
        at("north", "gap", "dark", T(2027, 5, 30, 12)), at("south", "fishing", "calm", T(2025, 6, 1, 6), lon=-3.15),
        at("north", "fishing", None, T(2027, 5, 30, 12)), at("north", "fishing", "back", T(2027, 5, 30, 14), T(2027, 5, 30, 12)),
    ]
    got = {r["vessel_id"]: tuple(r)[1:] for r in meeting_groups(staged(spark, rows), catalog).collect()}
    assert got == {"auk": ("auk", 3, 2, T(2025, 6, 1, 6)), "gull": ("auk", 3, 1, T(2027, 5, 30, 12)),
                   "tern": ("auk", 3, 1, T(2025, 6, 1, 6))}
    assert meeting_groups(staged(spark, []), catalog).count() == 0


def test_meeting_pairs_hold_numbers_instead_of_long_ids(spark):
    day = (T(2025, 1, 5), T(2025, 1, 5, 1))
    rows = [("r", "encounter", "vessel-b", *day, 1.0, 1.0, None, None), ("r", "fishing", "vessel-a", *day, 1.0, 1.0, None, None)]
    catalog = spark.createDataFrame([("r", 0.1)], "region string, radius_deg double")
    numbered, vessels = numbered_vessels(staged(spark, rows))
    met = meetings(numbered, catalog)
    assert dict(met.dtypes)["a"] == dict(met.dtypes)["b"] == "bigint"
    assert {n for r in met.collect() for n in (r["a"], r["b"])} == {r["number"] for r in vessels.collect()}


def test_identity_is_held_against_the_record_of_the_day(spark):
    def seen(name, flag, day, vessel="v"):
        return "r", "fishing", vessel, T(2025, 1, day), None, 0.0, 0.0, name, flag

    d = dt.date
    registry = spark.createDataFrame(
        [("v", d(2020, 1, 1), d(2025, 1, 10), "Old  Name", "AAA"), ("v", d(2025, 1, 10), None, "New", None), ("w", d(2026, 1, 1), None, "W", "A")],
        "vessel_id string, valid_from date, valid_to date, ship_name string, flag string")
    events = staged(spark, [
        seen(" old name ", "aaa", 2), seen("old name", "BBB", 3), seen("OLD NAME ", "bbb", 9), seen("old name", "AAA", 10),
        seen(" ", None, 4), seen("new", "ZZZ", 11), seen("x", "X", 5, "w"), seen("x", "X", 5, None)])
    got = [(r["valid_from"].year, r["broadcast_name"], r["broadcast_flag"], r["registry_name"], r["name_differs"], r["flag_differs"], r["n_events"])
           for r in identity_conflicts(events, registry).orderBy("valid_from").collect()]
    assert got == [(2020, "OLD NAME", "BBB", "Old  Name", False, True, 2), (2025, "OLD NAME", "AAA", "New", True, False, 1)]


def test_changes_lead_from_the_earlier_run_to_the_current_one(spark):
    t = Tables(spark, data_dir("odd"))
    raw = t.raw_vessel_events
    cut = raw.select(F.expr("percentile_approx(cast(fetched_at as timestamp), 0.8)")).first()[0]
    earlier = raw.where(F.col("fetched_at").cast("timestamp") < F.lit(cut))

    def counts(events):
        """Counts of each run by itself, zoned on its own."""
        zoned = pipeline.persist(pipeline.transform_regions(pipeline.Inputs(t.watch_regions, events, t.protected_areas, t.raw_effort_reports)))
        features = marts.vessel_features(marts.vessel_effort_mart(zoned, t.raw_effort_reports), marts.dark_then_reappear(zoned))
        return {(r["region"], r["vessel_id"], rule.name): r[rule.count_column]
                for r in features.collect() for rule in rules.ALL_RULES if r[rule.count_column]}

    before, after = counts(earlier), counts(raw)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in changes.run_changes(t.watch_regions, t.protected_areas, earlier, raw).collect()}

    def change(a, b):
        return "raised" if not a else "cleared" if not b else "more" if b > a else "fewer"

    pairs = {k: (before.get(k, 0), after.get(k, 0)) for k in before | after}
    assert got == {k: (a, b, change(a, b)) for k, (a, b) in pairs.items() if a != b}
    assert {"raised", "more"} <= {c for _, _, c in got.values()}
    assert staging.staged_events_unique(earlier).count() < staging.staged_events_unique(raw).count()
