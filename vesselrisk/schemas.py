"""Declared schemas for every input and output, so no table's shape depends on its data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


STRINGS = ArrayType(StringType())
RING = ArrayType(ArrayType(DoubleType()))
PARTS = ArrayType(ArrayType(RING))

POSITION = _s(("lat", DoubleType()), ("lon", DoubleType()))
VESSEL = _s(("id", StringType()), ("name", StringType()), ("flag", StringType()), ("type", StringType()))

WATCH_REGIONS = _s(
    ("region", StringType()), ("name", StringType()), ("description", StringType()),
    ("bbox", ArrayType(DoubleType())), ("date_start", DateType()), ("date_end", DateType()),
    ("wdpa_ids", STRINGS), ("edge_buffer_km", DoubleType()), ("cell_resolution", IntegerType()),
    ("datasets", STRINGS), ("event_types", STRINGS),
)

# One landed event record as the remote source gives it.
EVENT_RECORD = _s(
    ("id", StringType()), ("type", StringType()), ("start", StringType()), ("end", StringType()),
    ("position", POSITION), ("vessel", VESSEL),
)

RAW_VESSEL_EVENTS = StructType(
    EVENT_RECORD.fields
    + [StructField("event_type", StringType()), StructField("region", StringType()),
       StructField("fetched_at", TimestampNTZType())]
)

EFFORT_RECORD = _s(
    ("report_month", StringType()), ("vessel_id", StringType()), ("hours", DoubleType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("flag", StringType()), ("gear_type", StringType()),
)

RAW_EFFORT_REPORTS = _s(
    ("region", StringType()), ("report_month", StringType()), ("vessel_id", StringType()),
    ("hours", DoubleType()), ("lat", DoubleType()), ("lon", DoubleType()), ("flag", StringType()),
    ("gear_type", StringType()),
)

PROTECTED_AREAS = _s(
    ("site_id", LongType()), ("site_name", StringType()), ("iucn_cat", StringType()),
    ("marine", StringType()), ("layer", StringType()), ("status_year", IntegerType()),
    ("geometry", StringType()),
)

# A landed GeoJSON file of protected areas; a geometry stays JSON text.
AREA_PROPERTIES = StructType([f for f in PROTECTED_AREAS.fields if f.name != "geometry"])
AREA_COLLECTION = _s(("features", ArrayType(_s(("properties", AREA_PROPERTIES), ("geometry", StringType())))))

VESSEL_REGISTRY = _s(
    ("vessel_id", StringType()), ("ssvid", StringType()), ("imo", StringType()),
    ("ship_name", StringType()), ("callsign", StringType()), ("flag", StringType()),
    ("gear_type", StringType()), ("vessel_type", StringType()), ("length_m", DoubleType()),
    ("tonnage_gt", DoubleType()), ("valid_from", DateType()), ("valid_to", DateType()),
)

ANOMALY_LOG = _s(
    ("id", LongType()), ("region", StringType()), ("vessel_id", StringType()), ("lon", DoubleType()),
    ("lat", DoubleType()), ("ts", TimestampNTZType()), ("reasons", StringType()),
)

ANOMALIES = _s(
    ("id", LongType()), ("region", StringType()), ("vessel_id", StringType()), ("lon", DoubleType()),
    ("lat", DoubleType()), ("ts", TimestampNTZType()), ("reasons", STRINGS),
)

RUN_LOG = _s(
    ("region", StringType()), ("rows_processed", LongType()), ("anomalies_count", LongType()),
    ("duration_seconds", DoubleType()), ("failed", BooleanType()), ("ts", TimestampNTZType()),
)

BUS_MESSAGES = _s(
    ("offset", LongType()), ("channel", StringType()), ("published_at", TimestampNTZType()),
    ("payload", StringType()),
)

LANDED_FILES = _s(
    ("region", StringType()), ("dataset", StringType()), ("path", StringType()),
    ("landed_at", TimestampNTZType()), ("size_bytes", LongType()),
)

RAW_TABLES = {
    "watch_regions": WATCH_REGIONS,
    "raw_vessel_events": RAW_VESSEL_EVENTS,
    "raw_effort_reports": RAW_EFFORT_REPORTS,
    "protected_areas": PROTECTED_AREAS,
    "vessel_registry": VESSEL_REGISTRY,
    "anomaly_log": ANOMALY_LOG,
    "run_log": RUN_LOG,
    "bus_messages": BUS_MESSAGES,
    "landed_files": LANDED_FILES,
}

STAGED_EVENTS = _s(
    ("event_id", StringType()), ("region", StringType()), ("event_type", StringType()),
    ("source_type", StringType()), ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("vessel_id", StringType()),
    ("vessel_name", StringType()), ("vessel_flag", StringType()), ("vessel_type", StringType()),
)

ZONED_EVENTS = _s(
    ("region", StringType()), ("event_id", StringType()), ("event_type", StringType()),
    ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType()), ("lat", DoubleType()),
    ("lon", DoubleType()), ("vessel_id", StringType()), ("vessel_flag", StringType()),
    ("mpa_id", StringType()), ("proximity_zone", StringType()),
)

VESSEL_RESULTS = _s(
    ("region", StringType()), ("vessel_id", StringType()), ("score", DoubleType()),
    ("flags", STRINGS), ("reasons", STRINGS), ("last_seen", TimestampNTZType()),
)

FEED_ROW = _s(
    ("offset", LongType()), ("published_at", TimestampNTZType()), ("region", StringType()),
    ("vessel_id", StringType()), ("lon", DoubleType()), ("lat", DoubleType()),
    ("ts", TimestampNTZType()), ("reasons", STRINGS),
)

FEATURE_COLUMNS = [
    "total_fishing_hours",
    "events_inside",
    "events_edge",
    "events_outside",
    "gap_event_count",
    "encounter_count_inside",
    "loitering_count_inside",
    "dark_then_reappear_count",
]
