-- The five hottest days of each daily station.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT GHCN_ID, CAST(rank AS INT) AS rank, date, tmax FROM (
    SELECT GHCN_ID, date, tmax, row_number() OVER (PARTITION BY GHCN_ID ORDER BY tmax DESC, date) AS rank
    FROM m WHERE tmax IS NOT NULL) WHERE rank <= 5
