-- Heating and cooling degree days per station and month, base 18.3.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT GHCN_ID, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, count(*) AS n_days,
       sum(greatest(0, 18.3 - (tmin + tmax) / 2)) AS hdd, sum(greatest(0, (tmin + tmax) / 2 - 18.3)) AS cdd
FROM m WHERE tmin IS NOT NULL AND tmax IS NOT NULL GROUP BY GHCN_ID, year(date), month(date)
