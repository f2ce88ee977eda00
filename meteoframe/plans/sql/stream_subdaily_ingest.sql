-- The ingested store: one reading per station and instant, latest received winning.
SELECT Station_ID, Date_Time_Local, air_temp, precip, received_at FROM subdaily_obs QUALIFY row_number() OVER (
    PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at DESC,
    CASE WHEN air_temp IS NULL THEN 0 WHEN isnan(air_temp) THEN 2 ELSE 1 END DESC, air_temp DESC,
    dew_point_temperature DESC NULLS LAST, relative_humidity DESC NULLS LAST, wind_speed DESC NULLS LAST,
    wind_direction DESC NULLS LAST, wind_gust DESC NULLS LAST, sea_level_pressure DESC NULLS LAST,
    precip DESC NULLS LAST) = 1
