-- Runs of at least three consecutive days with tmax of 35 or more.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date), hot AS (
    SELECT GHCN_ID, date, tmax, date - CAST(row_number() OVER (PARTITION BY GHCN_ID ORDER BY date) AS INT) AS island
    FROM m WHERE tmax >= 35.0
)
SELECT GHCN_ID, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS n_days, max(tmax) AS peak_tmax
FROM hot GROUP BY GHCN_ID, island HAVING count(*) >= 3
