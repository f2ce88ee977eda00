-- Span, volume, distinct instants and local days of each sub-daily station.
WITH zones AS (
    SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID
), dated AS (
    SELECT o.*, CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS local_day,
           z.Station_ID IS NOT NULL AS known
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID
)
SELECT Station_ID, min(Date_Time_Local) AS first_reading, max(Date_Time_Local) AS last_reading,
       count(*) AS n_rows, count(DISTINCT Date_Time_Local) AS n_instants,
       count(DISTINCT local_day) AS n_local_days,
       count(*) FILTER (WHERE air_temp IS NOT NULL AND NOT isnan(air_temp)) AS n_air_temp,
       bool_or(known) AS has_meta
FROM dated GROUP BY Station_ID
