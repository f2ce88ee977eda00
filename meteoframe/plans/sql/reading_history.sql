-- Every version of each reading: its values from the moment they were received until they changed.
WITH received AS (
    SELECT * FROM subdaily_obs QUALIFY row_number() OVER (
        PARTITION BY Station_ID, Date_Time_Local, received_at ORDER BY
        air_temp DESC NULLS LAST, dew_point_temperature DESC NULLS LAST, relative_humidity DESC NULLS LAST,
        wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST, wind_gust DESC NULLS LAST,
        sea_level_pressure DESC NULLS LAST, precip DESC NULLS LAST) = 1
), seen AS (
    SELECT *, measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at) AS changed
    FROM (SELECT *, concat_ws('|', coalesce(CAST(air_temp AS VARCHAR), '-'), coalesce(CAST(dew_point_temperature AS VARCHAR), '-'),
                 coalesce(CAST(relative_humidity AS VARCHAR), '-'), coalesce(CAST(wind_speed AS VARCHAR), '-'),
                 coalesce(CAST(wind_direction AS VARCHAR), '-'), coalesce(CAST(wind_gust AS VARCHAR), '-'),
                 coalesce(CAST(sea_level_pressure AS VARCHAR), '-'), coalesce(CAST(precip AS VARCHAR), '-')) AS measures FROM received)
)
SELECT Station_ID, Date_Time_Local, row_number() OVER w AS version, air_temp, dew_point_temperature, relative_humidity,
       wind_speed, wind_direction, wind_gust, sea_level_pressure, precip, received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM seen WHERE changed WINDOW w AS (PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at)
