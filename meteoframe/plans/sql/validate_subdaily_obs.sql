-- Readings breaking a plausibility rule, with their sorted reason codes.
WITH known AS (SELECT DISTINCT Station_ID FROM subdaily_meta),
checked AS (
    SELECT o.Station_ID, o.Date_Time_Local, o.received_at, o.air_temp,
        list_sort(list_concat(
            CASE WHEN o.air_temp IS NULL OR isnan(o.air_temp) THEN ['air_temp_missing'] ELSE [] END,
            CASE WHEN NOT isnan(o.air_temp) AND (o.air_temp < -80 OR o.air_temp > 60) THEN ['air_temp_range'] ELSE [] END,
            CASE WHEN NOT isnan(o.relative_humidity) AND (o.relative_humidity < 0 OR o.relative_humidity > 100) THEN ['rh_range'] ELSE [] END,
            CASE WHEN o.wind_speed < 0 OR o.wind_gust < 0 THEN ['wind_negative'] ELSE [] END,
            CASE WHEN NOT isnan(o.wind_direction) AND (o.wind_direction < 0 OR o.wind_direction > 360) THEN ['direction_range'] ELSE [] END,
            CASE WHEN o.precip < 0 THEN ['precip_negative'] ELSE [] END,
            CASE WHEN isnan(o.sea_level_pressure) OR o.sea_level_pressure < 850 OR o.sea_level_pressure > 1090 THEN ['pressure_range'] ELSE [] END,
            CASE WHEN k.Station_ID IS NULL THEN ['unknown_station'] ELSE [] END,
            CASE WHEN o.received_at < o.Date_Time_Local THEN ['received_before_observed'] ELSE [] END
        )) AS reasons
    FROM subdaily_obs o LEFT JOIN known k ON o.Station_ID = k.Station_ID
)
SELECT * FROM checked WHERE len(reasons) > 0
