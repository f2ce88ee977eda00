-- Silences of more than six hours between consecutive distinct instants of a station.
WITH i AS (SELECT DISTINCT Station_ID, Date_Time_Local AS t FROM subdaily_obs),
n AS (SELECT Station_ID, t, lead(t) OVER (PARTITION BY Station_ID ORDER BY t) AS nt FROM i)
SELECT Station_ID, t AS gap_start, nt AS gap_end, (epoch_us(nt) - epoch_us(t)) / 3.6e9 AS gap_hours
FROM n WHERE nt IS NOT NULL AND (epoch_us(nt) - epoch_us(t)) / 3.6e9 > 6
