-- When each local day's highest air temperature was reached, on the station's clock.
WITH zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
v AS (
    SELECT o.Station_ID, o.Date_Time_Local AS t, o.air_temp, coalesce(z.zone, 'UTC') AS zone,
           CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS date
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID
    WHERE o.air_temp IS NOT NULL AND NOT isnan(o.air_temp)
), m AS (SELECT Station_ID, date, zone, max(air_temp) AS tmax FROM v GROUP BY ALL)
SELECT m.Station_ID, m.date, m.tmax, min(v.t) AS max_at, timezone(m.zone, min(v.t)) AS max_local
FROM m JOIN v ON m.Station_ID = v.Station_ID AND m.date = v.date AND v.air_temp = m.tmax
GROUP BY m.Station_ID, m.date, m.tmax, m.zone
