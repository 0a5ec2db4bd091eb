"""Column expressions shared by the operators."""

from stratus.functions.values import is_valid, nan_to_null, valid_or_null
from stratus.functions.geo import EARTH_RADIUS_KM, haversine_km
from stratus.functions.calendar import (
    DAY_NAMES, utc_date, utc_day_of_week, utc_day_name, utc_hour, unix_hours,
)

__all__ = [
    "is_valid", "nan_to_null", "valid_or_null", "EARTH_RADIUS_KM", "haversine_km",
    "DAY_NAMES", "utc_date", "utc_day_of_week", "utc_day_name", "utc_hour", "unix_hours",
]
