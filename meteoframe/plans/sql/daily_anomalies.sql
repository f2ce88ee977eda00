-- Daily maximum temperature against the station's normal for that calendar day.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip, max(snow) AS snow, max(snwd) AS snwd, max(tavg) AS tavg FROM daily_obs GROUP BY GHCN_ID, date), n AS (
    SELECT GHCN_ID, month(date) AS mo, day(date) AS dy, avg(tmax) AS tmax_normal, count(*) AS n_years
    FROM m GROUP BY GHCN_ID, month(date), day(date)
)
SELECT m.GHCN_ID, m.date, m.tmax, n.tmax_normal, m.tmax - n.tmax_normal AS anomaly, n.n_years
FROM m JOIN n ON m.GHCN_ID = n.GHCN_ID AND month(m.date) = n.mo AND day(m.date) = n.dy
WHERE m.tmax IS NOT NULL
