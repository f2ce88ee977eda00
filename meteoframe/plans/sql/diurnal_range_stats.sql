-- Monthly statistics of the daily temperature range.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT GHCN_ID, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, count(*) AS n_days,
       avg(tmax - tmin) AS range_mean, min(tmax - tmin) AS range_min, max(tmax - tmin) AS range_max,
       stddev_samp(tmax - tmin) AS range_stddev
FROM m WHERE tmin IS NOT NULL AND tmax IS NOT NULL AND tmin <= tmax GROUP BY GHCN_ID, year(date), month(date)
