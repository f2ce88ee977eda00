-- Per date, stations ranked by maximum temperature, ties sharing a rank.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT date, GHCN_ID, CAST(rank AS INT) AS rank, tmax FROM (
    SELECT date, GHCN_ID, tmax, rank() OVER (PARTITION BY date ORDER BY tmax DESC) AS rank
    FROM m WHERE tmax IS NOT NULL) WHERE rank <= 3
