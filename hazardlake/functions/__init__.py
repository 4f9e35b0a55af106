"""Column functions: built-in Spark expressions only, so they stay in codegen."""

from hazardlake.functions.geo import haversine_km, unit_vector
from hazardlake.functions.text import py_float_text, region_of
from hazardlake.functions.timefmt import (
    archive_instant, fire_acq_datetime, iso_from_epoch_millis, iso_instant,
    midnight_of_date, utc_date, utc_minute,
)

__all__ = [
    "haversine_km", "unit_vector", "py_float_text", "region_of", "archive_instant",
    "fire_acq_datetime", "iso_from_epoch_millis", "iso_instant", "midnight_of_date",
    "utc_date", "utc_minute",
]
