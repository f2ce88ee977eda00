-- Seven-day trailing precipitation totals for every station and recorded date.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT a.GHCN_ID, a.date, sum(b.precip) AS precip_7d, count(b.precip) AS n_days_7d
FROM m a LEFT JOIN m b ON a.GHCN_ID = b.GHCN_ID AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.GHCN_ID, a.date
