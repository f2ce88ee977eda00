-- The unified daily record: rollups merged with linked daily values, one row per station-day.
-- Statements are written for a DuckDB session of any time zone.
WITH zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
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
)
SELECT * FROM unified
