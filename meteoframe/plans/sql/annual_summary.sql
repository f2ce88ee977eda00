-- Yearly extremes and totals per daily station.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT GHCN_ID, CAST(year(date) AS INT) AS year, count(*) AS n_days, max(tmax) AS tmax_max,
       min(tmin) AS tmin_min, sum(precip) AS precip_total,
       count(*) FILTER (WHERE tmax >= 32.2) AS hot_days, count(*) FILTER (WHERE tmin < 0) AS frost_days
FROM m GROUP BY GHCN_ID, year(date)
