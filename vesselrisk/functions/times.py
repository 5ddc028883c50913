"""Timestamp text to UTC wall-clock `timestamp_ntz`, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time text without a zone designator: taken as UTC.
_NO_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"
# A bare ISO date: midnight UTC.
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def utc_ntz(text: Column) -> Column:
    """ISO 8601 text as UTC `timestamp_ntz`: offsets applied, no zone means UTC, bad text null.

    The text is first given an explicit zone, so parsing yields an instant whatever the
    session zone is; the instant's epoch microseconds are then laid on the UTC wall clock.
    """
    trimmed = F.trim(text)
    zoned = (
        F.when(trimmed.rlike(_NO_ZONE), F.concat(trimmed, F.lit("Z")))
        .when(trimmed.rlike(_DATE_ONLY), F.concat(trimmed, F.lit("T00:00:00Z")))
        .otherwise(trimmed)
    )
    micros = F.unix_micros(F.try_to_timestamp(zoned))
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_to_iso(ts: Column) -> Column:
    """UTC `timestamp_ntz` as ISO 8601 text with microseconds and a `Z` suffix."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def ntz_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC of a UTC `timestamp_ntz`, rounded down."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(1_000_000)).cast("bigint")
