-- First and last date and per-measure day counts of each daily station.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date)
SELECT GHCN_ID, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       count(tmin) AS n_tmin, count(tmax) AS n_tmax, count(precip) AS n_precip, count(snow) AS n_snow,
       GHCN_ID IN (SELECT GHCN_ID FROM daily_meta) AS has_meta
FROM m GROUP BY GHCN_ID
