-- Air temperature at UTC hour marks, exact or interpolated across at most three hours.
WITH d AS (SELECT * FROM subdaily_obs QUALIFY row_number() OVER (PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at DESC, CASE WHEN air_temp IS NULL THEN 0 WHEN isnan(air_temp) THEN 2 ELSE 1 END DESC, air_temp DESC) = 1), v AS (SELECT Station_ID, Date_Time_Local AS t, air_temp FROM d WHERE air_temp IS NOT NULL AND NOT isnan(air_temp)),
span AS (SELECT Station_ID, min(t) AS f, max(t) AS l FROM v GROUP BY Station_ID),
hours AS (
    SELECT Station_ID, unnest(generate_series(
        CASE WHEN to_timestamp(floor(epoch(f) / 3600) * 3600) = f THEN f ELSE to_timestamp(floor(epoch(f) / 3600) * 3600) + INTERVAL 1 HOUR END,
        to_timestamp(floor(epoch(l) / 3600) * 3600), INTERVAL 1 HOUR)) AS hour
    FROM span
), before AS (
    SELECT h.Station_ID, h.hour, p.t AS t0, p.air_temp AS v0
    FROM hours h ASOF JOIN v p ON h.Station_ID = p.Station_ID AND p.t <= h.hour
), both_sides AS (
    SELECT b.*, n.t AS t1, n.air_temp AS v1
    FROM before b ASOF JOIN v n ON b.Station_ID = n.Station_ID AND n.t >= b.hour
)
SELECT Station_ID, hour,
       CASE WHEN t0 = hour THEN v0
            ELSE v0 + (v1 - v0) * (epoch_us(hour) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS air_temp
FROM both_sides WHERE t0 = hour OR epoch_us(t1) - epoch_us(t0) <= 3 * 3600000000
