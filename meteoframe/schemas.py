"""Column names shared by the stores and jobs."""

from __future__ import annotations

#: Sub-daily station key and reading time (an instant, despite the name).
STATION_ID = "Station_ID"
READING_TIME = "Date_Time_Local"
RECEIVED_AT = "received_at"

#: Daily-network station key and date.
GHCN_ID = "GHCN_ID"
DATE = "date"

#: Every measure column of the stored sub-daily readings.
SUBDAILY_MEASURES = (
    "air_temp", "dew_point_temperature", "relative_humidity", "wind_speed",
    "wind_direction", "wind_gust", "sea_level_pressure", "precip",
)

#: Measures read from raw sub-daily station files.
RAW_SUBDAILY_MEASURES = ("air_temp", "precip", "relative_humidity", "wind_speed")

#: Measures of the daily network and of the unified daily record.
DAILY_MEASURES = ("tmin", "tmax", "precip", "snow", "snwd", "tavg")

#: Daily measures a rolled-up sub-daily day can supply.
ROLLUP_MEASURES = ("tmin", "tmax", "precip")

#: Attributes of a sub-daily station row.
SUBDAILY_STATION_COLUMNS = (
    "Station_ID", "Station_Name", "latitude", "longitude", "elevation_ft",
    "state", "local_timezone",
)

#: Attributes of a daily-network station row.
DAILY_STATION_COLUMNS = ("GHCN_ID", "latitude", "longitude", "elevation", "name")

#: Zone used for a station whose rows name none.
DEFAULT_ZONE = "UTC"
