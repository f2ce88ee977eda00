-- Runs of twelve or more consecutive readings with one exact air temperature.
WITH d AS (SELECT * FROM subdaily_obs QUALIFY row_number() OVER (PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at DESC, CASE WHEN air_temp IS NULL THEN 0 WHEN isnan(air_temp) THEN 2 ELSE 1 END DESC, air_temp DESC) = 1), s AS (
    SELECT Station_ID, Date_Time_Local AS t, air_temp,
           CASE WHEN air_temp IS NOT NULL AND NOT isnan(air_temp)
                 AND lag(air_temp) OVER w IS NOT NULL AND NOT isnan(lag(air_temp) OVER w)
                 AND lag(air_temp) OVER w = air_temp THEN 0 ELSE 1 END AS start
    FROM d WINDOW w AS (PARTITION BY Station_ID ORDER BY Date_Time_Local)
), r AS (SELECT *, sum(start) OVER (PARTITION BY Station_ID ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT Station_ID, min(t) AS run_start, max(t) AS run_end, count(*) AS n_readings, min(air_temp) AS air_temp
FROM r WHERE air_temp IS NOT NULL AND NOT isnan(air_temp) GROUP BY Station_ID, run HAVING count(*) >= 12
