-- Station instants with two or more different sets of measures.
WITH versions AS (
    SELECT Station_ID, Date_Time_Local, air_temp, dew_point_temperature, relative_humidity,
           wind_speed, wind_direction, wind_gust, sea_level_pressure, precip,
           count(*) AS n,
           min(CASE WHEN NOT isnan(air_temp) THEN air_temp END) AS amin,
           max(CASE WHEN NOT isnan(air_temp) THEN air_temp END) AS amax,
           min(received_at) AS f, max(received_at) AS l
    FROM subdaily_obs
    GROUP BY Station_ID, Date_Time_Local, air_temp, dew_point_temperature, relative_humidity,
             wind_speed, wind_direction, wind_gust, sea_level_pressure, precip
)
SELECT Station_ID, Date_Time_Local, sum(n) AS n_rows, count(*) AS n_versions,
       min(amin) AS air_temp_min, max(amax) AS air_temp_max,
       min(f) AS first_received, max(l) AS last_received
FROM versions GROUP BY Station_ID, Date_Time_Local HAVING count(*) >= 2
