-- Readings received by 48 hours after their local day ended, rolled up to local days.
WITH zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
dated AS (
    SELECT o.*, CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS date, coalesce(z.zone, 'UTC') AS zone
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID
), closed AS (
    SELECT *, timezone(zone, CAST(date + 1 AS TIMESTAMP)) + INTERVAL 48 HOUR AS close FROM dated
)
SELECT Station_ID, date, min(CASE WHEN NOT isnan(air_temp) THEN air_temp END) AS tmin,
       max(CASE WHEN NOT isnan(air_temp) THEN air_temp END) AS tmax,
       sum(CASE WHEN NOT isnan(precip) THEN precip END) AS precip, count(*) AS n_rows
FROM closed WHERE received_at <= close GROUP BY Station_ID, date
