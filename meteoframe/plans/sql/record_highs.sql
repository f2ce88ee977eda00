-- Days beating every earlier year's maximum for that station and calendar day.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date), t AS (SELECT * FROM m WHERE tmax IS NOT NULL),
prev AS (
    SELECT a.GHCN_ID, a.date, a.tmax, max(b.tmax) AS previous_record
    FROM t a JOIN t b ON a.GHCN_ID = b.GHCN_ID AND month(a.date) = month(b.date)
         AND day(a.date) = day(b.date) AND year(b.date) < year(a.date)
    GROUP BY a.GHCN_ID, a.date, a.tmax
)
SELECT p.GHCN_ID, p.date, p.tmax, p.previous_record,
       (SELECT CAST(max(year(b.date)) AS INT) FROM t b WHERE b.GHCN_ID = p.GHCN_ID
          AND month(b.date) = month(p.date) AND day(b.date) = day(p.date)
          AND year(b.date) < year(p.date) AND b.tmax = p.previous_record) AS previous_year
FROM prev p WHERE p.tmax > p.previous_record
