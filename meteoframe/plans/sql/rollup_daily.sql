-- Readings rolled up to station-local days; a station's zone is its smallest named zone, else UTC.
WITH zones AS (
    SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID
), dated AS (
    SELECT o.Station_ID,
           CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS date,
           CASE WHEN isnan(o.air_temp) THEN NULL ELSE o.air_temp END AS air,
           CASE WHEN isnan(o.precip) THEN NULL ELSE o.precip END AS p
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID
)
SELECT Station_ID, date, min(air) AS tmin, max(air) AS tmax, sum(p) AS precip, count(*) AS n_rows
FROM dated GROUP BY Station_ID, date
