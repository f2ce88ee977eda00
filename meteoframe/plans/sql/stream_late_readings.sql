-- Readings received more than 48 hours after their local day ended.
WITH zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
dated AS (
    SELECT o.*, CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS date, coalesce(z.zone, 'UTC') AS zone
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID
), closed AS (
    SELECT *, timezone(zone, CAST(date + 1 AS TIMESTAMP)) + INTERVAL 48 HOUR AS close FROM dated
)
SELECT Station_ID, Date_Time_Local, received_at, date,
       (epoch_us(received_at) - epoch_us(Date_Time_Local)) / 3.6e9 AS hours_late
FROM closed WHERE received_at > close
