"""Names and constants shared by the weather and statistics jobs.

Measure lists drive both the request URLs and the typing of parsed arrays,
so one list decides which columns exist end to end.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Location tuple of a weather response: the place, as the service snapped it,
# plus the zone fields it reported. The same place with another offset or
# abbreviation is another location.
LOC = (
    "latitude",
    "longitude",
    "timezone",
    "timezone_abbreviation",
    "utc_offset_seconds",
    "elevation",
)

LOC_TYPES = {
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "timezone": T.StringType(),
    "timezone_abbreviation": T.StringType(),
    "utc_offset_seconds": T.LongType(),
    "elevation": T.DoubleType(),
}

# Daily measures of the weather archive, in the service's order, with the
# Spark type each is stored as.
DAILY_MEASURES = (
    ("weather_code", T.LongType()),
    ("temperature_2m_max", T.DoubleType()),
    ("temperature_2m_min", T.DoubleType()),
    ("temperature_2m_mean", T.DoubleType()),
    ("apparent_temperature_max", T.DoubleType()),
    ("apparent_temperature_min", T.DoubleType()),
    ("apparent_temperature_mean", T.DoubleType()),
    ("precipitation_sum", T.DoubleType()),
    ("rain_sum", T.DoubleType()),
    ("snowfall_sum", T.DoubleType()),
    ("precipitation_hours", T.DoubleType()),
    ("wind_speed_10m_max", T.DoubleType()),
    ("wind_gusts_10m_max", T.DoubleType()),
    ("wind_direction_10m_dominant", T.LongType()),
    ("et0_fao_evapotranspiration", T.DoubleType()),
    ("shortwave_radiation_sum", T.DoubleType()),
)

# Hourly measures, in the service's order.
HOURLY_MEASURES = (
    ("temperature_2m", T.DoubleType()),
    ("relative_humidity_2m", T.LongType()),
    ("dew_point_2m", T.DoubleType()),
    ("apparent_temperature", T.DoubleType()),
    ("precipitation", T.DoubleType()),
    ("wind_speed_10m", T.DoubleType()),
    ("wind_direction_10m", T.LongType()),
)

DAILY_NAMES = tuple(name for name, _ in DAILY_MEASURES)
HOURLY_NAMES = tuple(name for name, _ in HOURLY_MEASURES)

WEATHER_ARCHIVE = "weather_archive"
WEATHER_FORECAST = "weather_forecast"
SDMX_DATASET = "demo_r_pjanind3"

# Request defaults of the weather service when a site leaves them empty.
DEFAULT_LATITUDE = 4.624335
DEFAULT_LONGITUDE = -74.063644
DEFAULT_TIMEZONE = "America/Bogota"

# SDMX request path parts: agency and dataflow version.
SDMX_AGENCY = "ESTAT"
SDMX_VERSION = "1.0"

# Series-key dimensions kept in the observation table, in column order.
SDMX_DIMENSIONS = ("geo", "unit", "indic_de", "freq")

# Filter names of the statistics specification and the request parameter each
# becomes; `time` is sent as the TIME_PERIOD dimension.
SDMX_FILTER_PARAMS = (
    ("freq", "c[freq]"),
    ("indic_de", "c[indic_de]"),
    ("unit", "c[unit]"),
    ("time", "c[TIME_PERIOD]"),
)

# Indicator codes of the demographic gold table and the column each becomes,
# in column order.
INDICATOR_COLUMNS = (
    ("MEDAGEPOP", "median_age_total"),
    ("MMEDAGEPOP", "median_age_male"),
    ("FMEDAGEPOP", "median_age_female"),
    ("DEPRATIO1", "dependency_ratio"),
)
