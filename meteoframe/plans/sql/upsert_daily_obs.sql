-- One daily row per station and date, each measure its largest non-null value.
SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow,
       max(snwd) AS snwd, max(tavg) AS tavg
FROM daily_obs GROUP BY GHCN_ID, date
