-- Wet readings grouped into events separated by at least six dry hours.
WITH d AS (
    SELECT * FROM subdaily_obs QUALIFY row_number() OVER (
        PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at DESC,
        CASE WHEN precip IS NULL THEN 0 WHEN isnan(precip) THEN 2 ELSE 1 END DESC, precip DESC) = 1
), w AS (SELECT Station_ID, Date_Time_Local AS t, precip FROM d WHERE NOT isnan(precip) AND precip > 0),
s AS (
    SELECT *, CASE WHEN lag(t) OVER x IS NULL OR t - lag(t) OVER x >= INTERVAL 6 HOUR THEN 1 ELSE 0 END AS start
    FROM w WINDOW x AS (PARTITION BY Station_ID ORDER BY t)
), e AS (SELECT *, sum(start) OVER (PARTITION BY Station_ID ORDER BY t ROWS UNBOUNDED PRECEDING) AS ev FROM s)
SELECT Station_ID, min(t) AS event_start, max(t) AS event_end, count(*) AS n_readings,
       sum(precip) AS total_precip, max(precip) AS max_precip
FROM e GROUP BY Station_ID, ev
