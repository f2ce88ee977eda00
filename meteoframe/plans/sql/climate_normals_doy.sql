-- Per station and calendar day, means over all years.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT GHCN_ID, CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day, count(*) AS n_years,
       avg(tmax) AS tmax_normal, avg(tmin) AS tmin_normal, avg(precip) AS precip_normal
FROM m GROUP BY GHCN_ID, month(date), day(date)
