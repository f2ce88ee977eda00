-- Every station on UTC hour marks with the latest reading at most two hours before each mark.
WITH d AS (SELECT * FROM subdaily_obs QUALIFY row_number() OVER (PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at DESC, CASE WHEN air_temp IS NULL THEN 0 WHEN isnan(air_temp) THEN 2 ELSE 1 END DESC, air_temp DESC) = 1), span AS (SELECT Station_ID, min(Date_Time_Local) AS f, max(Date_Time_Local) AS l FROM d GROUP BY Station_ID),
hours AS (
    SELECT Station_ID, unnest(generate_series(
        CASE WHEN to_timestamp(floor(epoch(f) / 3600) * 3600) = f THEN f ELSE to_timestamp(floor(epoch(f) / 3600) * 3600) + INTERVAL 1 HOUR END,
        to_timestamp(floor(epoch(l) / 3600) * 3600), INTERVAL 1 HOUR)) AS hour
    FROM span
)
SELECT h.Station_ID, h.hour, d.Date_Time_Local AS reading_time, d.air_temp
FROM hours h ASOF JOIN d ON h.Station_ID = d.Station_ID AND d.Date_Time_Local <= h.hour
WHERE h.hour - d.Date_Time_Local <= INTERVAL 2 HOUR
