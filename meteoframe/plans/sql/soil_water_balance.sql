-- Water in the soil (at most 100 mm, full at first) after each unified day with temperatures and rain.
WITH RECURSIVE zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
r AS (
    SELECT o.Station_ID, CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS date,
           min(CASE WHEN NOT isnan(o.air_temp) THEN o.air_temp END) AS tmin,
           max(CASE WHEN NOT isnan(o.air_temp) THEN o.air_temp END) AS tmax,
           sum(CASE WHEN NOT isnan(o.precip) THEN o.precip END) AS precip
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID GROUP BY ALL
), pairs AS (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL),
dd AS (
    SELECT p.Station_ID, o.date, max(o.tmin) AS tmin, max(o.tmax) AS tmax, max(o.precip) AS precip,
           max(o.snow) AS snow, max(o.snwd) AS snwd, max(o.tavg) AS tavg
    FROM pairs p JOIN daily_obs o ON p.GHCN_ID = o.GHCN_ID GROUP BY ALL
), hs AS (SELECT DISTINCT Station_ID FROM subdaily_obs),
unified AS (
    SELECT coalesce(r.Station_ID, dd.Station_ID) AS Station_ID, coalesce(r.date, dd.date) AS date,
           coalesce(dd.tmin, r.tmin) AS tmin, coalesce(dd.tmax, r.tmax) AS tmax,
           coalesce(dd.precip, r.precip) AS precip,
           CASE WHEN hs.Station_ID IS NULL THEN dd.snow END AS snow,
           CASE WHEN hs.Station_ID IS NULL THEN dd.snwd END AS snwd,
           CASE WHEN hs.Station_ID IS NULL THEN dd.tavg END AS tavg
    FROM r FULL JOIN dd ON r.Station_ID = dd.Station_ID AND r.date = dd.date
    LEFT JOIN hs ON hs.Station_ID = coalesce(r.Station_ID, dd.Station_ID)
), places AS (
    SELECT Station_ID, min(latitude) AS lat FROM (
        SELECT Station_ID, latitude FROM subdaily_meta
        UNION ALL
        SELECT p.Station_ID, d.latitude FROM pairs p JOIN daily_meta d ON p.GHCN_ID = d.GHCN_ID)
    GROUP BY Station_ID HAVING min(latitude) IS NOT NULL
), sun AS (
    SELECT u.Station_ID, u.date, u.tmin, u.tmax, u.precip, radians(p.lat) AS phi,
           1 + 0.033 * cos(2 * pi() / 365 * dayofyear(u.date)) AS dr,
           0.409 * sin(2 * pi() / 365 * dayofyear(u.date) - 1.39) AS delta
    FROM unified u JOIN places p ON u.Station_ID = p.Station_ID
    WHERE NOT isnan(u.tmin) AND NOT isnan(u.tmax) AND NOT isnan(u.precip)
), days AS MATERIALIZED (
    SELECT Station_ID, date, precip, row_number() OVER (PARTITION BY Station_ID ORDER BY date) AS n,
           greatest(0, 0.0023 * ((tmin + tmax) / 2 + 17.8) * sqrt(greatest(tmax - tmin, 0)) * 0.408
               * 24 * 60 / pi() * 0.0820 * dr * (ws * sin(phi) * sin(delta) + cos(phi) * cos(delta) * sin(ws))) AS et0
    FROM (SELECT *, acos(greatest(-1, least(1, -tan(phi) * tan(delta)))) AS ws FROM sun)
), soil AS (
    SELECT Station_ID, CAST(NULL AS DATE) AS date, CAST(0 AS DOUBLE) AS precip, CAST(0 AS DOUBLE) AS et0,
           CAST(0 AS BIGINT) AS n, CAST(100 AS DOUBLE) AS x
    FROM days WHERE n = 1
    UNION ALL
    SELECT d.Station_ID, d.date, d.precip, d.et0, d.n, least(greatest(s.x, 0), 100) + d.precip - d.et0
    FROM soil s JOIN days d ON d.Station_ID = s.Station_ID AND d.n = s.n + 1
)
SELECT Station_ID, date, precip, et0, least(greatest(x, 0), 100) AS storage, greatest(x - 100, 0) AS runoff,
       greatest(-x, 0) AS shortage
FROM soil WHERE n > 0
