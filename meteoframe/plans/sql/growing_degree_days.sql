-- Daily and season-to-date growing degree days, base 10 and cap 30.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date), g AS (
    SELECT GHCN_ID, date, greatest(0, (least(tmax, 30) + greatest(tmin, 10)) / 2 - 10) AS gdd
    FROM m WHERE tmin IS NOT NULL AND tmax IS NOT NULL
)
SELECT GHCN_ID, date, gdd, sum(gdd) OVER (PARTITION BY GHCN_ID, year(date) ORDER BY date) AS gdd_cum FROM g
