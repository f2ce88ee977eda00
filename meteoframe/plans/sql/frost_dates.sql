-- Last spring frost, first autumn frost and frost-free days per station and year.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date), y AS (
    SELECT GHCN_ID, CAST(year(date) AS INT) AS year,
           max(date) FILTER (WHERE tmin <= 0 AND month(date) <= 6) AS last_spring_frost,
           min(date) FILTER (WHERE tmin <= 0 AND month(date) >= 7) AS first_autumn_frost
    FROM m GROUP BY GHCN_ID, year(date)
)
SELECT *, CAST(first_autumn_frost - last_spring_frost - 1 AS INT) AS frost_free_days FROM y
