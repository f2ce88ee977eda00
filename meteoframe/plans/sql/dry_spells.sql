-- Runs of at least seven consecutive zero-precipitation days.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date), dry AS (
    SELECT GHCN_ID, date, date - CAST(row_number() OVER (PARTITION BY GHCN_ID ORDER BY date) AS INT) AS island
    FROM m WHERE precip = 0
)
SELECT GHCN_ID, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS n_days
FROM dry GROUP BY GHCN_ID, island HAVING count(*) >= 7
