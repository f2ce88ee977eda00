-- Monthly climate summary per daily station, after merging repeated days.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT GHCN_ID, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, count(*) AS n_days,
       avg(tmax) AS tmax_mean, avg(tmin) AS tmin_mean, sum(precip) AS precip_total,
       count(*) FILTER (WHERE precip >= 1.0) AS wet_days, sum(snow) AS snow_total
FROM m GROUP BY GHCN_ID, year(date), month(date)
