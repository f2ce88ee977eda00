-- Readings of the example stations for local 2024-01-05..09 in Los Angeles, nested newest first.
WITH sel AS (
    SELECT * FROM subdaily_obs
    WHERE Station_ID IN ('QRSM1', 'QJ00005', 'QC00004', 'G3667')
      AND Date_Time_Local >= timezone('America/Los_Angeles', TIMESTAMP '2024-01-05 00:00:00')
      AND Date_Time_Local <= timezone('America/Los_Angeles', TIMESTAMP '2024-01-10 00:00:00')
), m AS (SELECT DISTINCT * FROM subdaily_meta)
SELECT sel.Station_ID, m.Station_Name, m.latitude, m.longitude, m.elevation_ft, m.state, m.local_timezone,
       list(struct_pack(Date_Time_Local := sel.Date_Time_Local,
                        local_time := timezone('America/Los_Angeles', sel.Date_Time_Local),
                        air_temp := sel.air_temp, dew_point_temperature := sel.dew_point_temperature,
                        relative_humidity := sel.relative_humidity, wind_speed := sel.wind_speed,
                        wind_direction := sel.wind_direction, wind_gust := sel.wind_gust,
                        sea_level_pressure := sel.sea_level_pressure, precip := sel.precip,
                        received_at := sel.received_at)
            ORDER BY sel.Date_Time_Local DESC, sel.air_temp DESC NULLS LAST,
                     sel.dew_point_temperature DESC NULLS LAST, sel.relative_humidity DESC NULLS LAST,
                     sel.wind_speed DESC NULLS LAST, sel.wind_direction DESC NULLS LAST,
                     sel.wind_gust DESC NULLS LAST, sel.sea_level_pressure DESC NULLS LAST,
                     sel.precip DESC NULLS LAST, sel.received_at DESC) AS obs
FROM sel LEFT JOIN m ON sel.Station_ID = m.Station_ID
GROUP BY ALL
