"""The batch pipeline as one plan over all regions.

    raw events ─ stage ─┐
    areas ─ per region ─┴─ zone ─┬─ counts ──┐
    effort ─────────────────────┼───────────┴─ mart ─ features ─ rules + forest ─ vessel scores
                                ├─ dark/reappear ──────────┘                         │
                                ├─ hex cells ─ hotspots                               │
                                └──────────── latest near event ─ anomalies ─── area scores

Zoned events feed five consumers, so they are stored once per run rather than recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vesselrisk.operators import cells, marts, rules, scoring, spatial
from vesselrisk.operators.forest import isolation_forest
from vesselrisk.operators.polygons import region_shapes
from vesselrisk.operators.staging import staged_events_unique
from vesselrisk.sinks.tables import stored
from vesselrisk.sources.regions import region_catalog
from vesselrisk.sources.tables import Tables


#: Columns of zoned events that features and scores of vessels and areas depend on.
SCORED = ["region", "vessel_id", "event_type", "start_ts", "end_ts", "mpa_id", "proximity_zone"]


@dataclass
class Inputs:
    """The raw inputs of one pipeline run."""

    regions: DataFrame
    raw_events: DataFrame
    areas: DataFrame
    effort: DataFrame

    @classmethod
    def from_tables(cls, t: Tables) -> "Inputs":
        return cls(t.watch_regions, t.raw_vessel_events, t.protected_areas, t.raw_effort_reports)

    def only(self, names: list[str]) -> "Inputs":
        """The same inputs restricted to some regions (areas are global and stay whole)."""
        from pyspark.sql import functions as F

        keep = F.col("region").isin(list(names))
        return Inputs(self.regions.where(keep), self.raw_events.where(keep), self.areas, self.effort.where(keep))


def transform_regions(inp: Inputs) -> DataFrame:
    """Staged, de-duplicated events of every region zoned against the region's areas."""
    catalog = region_catalog(inp.regions)
    # Zoning reads the shapes several times.
    shapes = stored(region_shapes(catalog, inp.areas), "shapes")
    places = inp.raw_events.select("region", "position.lon", "position.lat")
    return spatial.zone_events(staged_events_unique(inp.raw_events), shapes, catalog, places)


def persist(df: DataFrame) -> DataFrame:
    """Compute a reused intermediate once. It is stored compressed, and later steps read only the columns they need."""
    return stored(df, "reused")


def features_of(zoned: DataFrame, effort: DataFrame) -> DataFrame:
    mart = marts.vessel_effort_mart(zoned, effort)
    return marts.vessel_features(mart, marts.dark_then_reappear(zoned))


def score_vessels(features: DataFrame, forest_scores: DataFrame | None = None) -> DataFrame:
    """Vessel results: rules plus the region-normalised isolation-forest score."""
    raw = forest_scores if forest_scores is not None else isolation_forest(features)
    base = scoring.normalize_scores(raw, "raw_score")
    return scoring.merge_scores(base, rules.apply_rules(features))


@dataclass
class Results:
    zoned: DataFrame
    mart: DataFrame
    features: DataFrame
    vessels: DataFrame
    mpa_scores: DataFrame
    hotspots: DataFrame
    latest_near: DataFrame
    rules: DataFrame


def run_plan(inp: Inputs, checkpoint: bool = True) -> Results:
    """Every result table of a run for all regions of `inp`, as lazy DataFrames."""
    zoned = transform_regions(inp)
    if checkpoint:
        zoned = persist(zoned)
    mart = marts.vessel_effort_mart(zoned, inp.effort)
    feats = marts.vessel_features(mart, marts.dark_then_reappear(zoned))
    if checkpoint:
        feats = persist(feats)
    applied = rules.apply_rules(feats)
    vessels = scoring.merge_scores(scoring.normalize_scores(isolation_forest(feats), "raw_score"), applied)
    if checkpoint:
        vessels = persist(vessels)
    catalog = region_catalog(inp.regions)
    hot = cells.hotspot_cells(cells.assign_cell(zoned, catalog))
    return Results(
        zoned=zoned,
        mart=mart,
        features=feats,
        vessels=vessels,
        mpa_scores=scoring.mpa_scores(zoned, vessels),
        hotspots=hot,
        latest_near=marts.latest_near_event(zoned),
        rules=applied,
    )
