"""Column expressions: IDs, dates and zones, numbers, distances."""
from meteoframe.functions.numeric import is_measured, nan_high_key, nan_to_null, text_to_double
from meteoframe.functions.time import (
    hours_between,
    local_date,
    local_day_seconds,
    local_midnight,
    local_wall_clock,
    next_local_midnight,
    parse_raw_timestamp,
    parse_ymd,
    utc_date,
    utc_wall_clock,
)

__all__ = [
    
    "is_measured", "nan_high_key", "nan_to_null", "text_to_double", "hours_between",
    "local_date", "local_day_seconds", "local_midnight", "local_wall_clock",
    "next_local_midnight", "parse_raw_timestamp", "parse_ymd", "utc_date", "utc_wall_clock",
]
