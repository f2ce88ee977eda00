-- Readings differing by more than 15 from both neighbours, each within two hours.
WITH d AS (SELECT * FROM subdaily_obs QUALIFY row_number() OVER (PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at DESC, CASE WHEN air_temp IS NULL THEN 0 WHEN isnan(air_temp) THEN 2 ELSE 1 END DESC, air_temp DESC) = 1), v AS (SELECT Station_ID, Date_Time_Local AS t, air_temp FROM d WHERE air_temp IS NOT NULL AND NOT isnan(air_temp)),
n AS (
    SELECT *, lag(t) OVER w AS pt, lag(air_temp) OVER w AS prev_air_temp,
           lead(t) OVER w AS nt, lead(air_temp) OVER w AS next_air_temp
    FROM v WINDOW w AS (PARTITION BY Station_ID ORDER BY t)
)
SELECT Station_ID, t AS Date_Time_Local, air_temp, prev_air_temp, next_air_temp FROM n
WHERE pt IS NOT NULL AND nt IS NOT NULL AND t - pt <= INTERVAL 2 HOUR AND nt - t <= INTERVAL 2 HOUR
  AND abs(air_temp - prev_air_temp) > 15 AND abs(air_temp - next_air_temp) > 15
