-- Unified daily values of the example stations for 2022-03-01..2024-04-21, nested newest first.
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
), ustations AS (
    SELECT coalesce(s.Station_ID, l.Station_ID) AS Station_ID, s.Station_Name, s.elevation_ft, s.state,
           s.local_timezone, l.GHCN_ID, l.elevation, l.name,
           CASE WHEN s.latitude IS NULL THEN l.latitude WHEN l.latitude IS NULL THEN s.latitude ELSE least(s.latitude, l.latitude) END AS latitude,
           CASE WHEN s.longitude IS NULL THEN l.longitude WHEN l.longitude IS NULL THEN s.longitude ELSE least(s.longitude, l.longitude) END AS longitude
    FROM (SELECT DISTINCT * FROM subdaily_meta) s
    FULL JOIN (SELECT p.Station_ID, p.GHCN_ID, d.latitude, d.longitude, d.elevation, d.name
               FROM (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL) p
               LEFT JOIN (SELECT DISTINCT * FROM daily_meta) d ON p.GHCN_ID = d.GHCN_ID) l
      ON s.Station_ID = l.Station_ID
), sel AS (
    SELECT * FROM unified WHERE Station_ID IN ('QRSM1', 'QJ00005', 'QC00004', 'G3667')
      AND date BETWEEN DATE '2022-03-01' AND DATE '2024-04-22'
)
SELECT sel.Station_ID, m.Station_Name, m.latitude, m.longitude, m.elevation_ft, m.state, m.local_timezone,
       list(struct_pack(date := sel.date, tmin := sel.tmin, tmax := sel.tmax, precip := sel.precip,
                        snow := sel.snow, snwd := sel.snwd, tavg := sel.tavg, GHCN_ID := m.GHCN_ID,
                        elevation := m.elevation, name := m.name)
            ORDER BY sel.date DESC, m.GHCN_ID, m.elevation, m.name) AS obs
FROM sel LEFT JOIN ustations m ON sel.Station_ID = m.Station_ID
GROUP BY sel.Station_ID, m.Station_Name, m.latitude, m.longitude, m.elevation_ft, m.state, m.local_timezone
