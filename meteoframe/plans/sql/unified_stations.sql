-- Sub-daily and daily station rows linked through the crosswalk, coordinates reconciled.
WITH ustations AS (
    SELECT coalesce(s.Station_ID, l.Station_ID) AS Station_ID, s.Station_Name, s.elevation_ft, s.state,
           s.local_timezone, l.GHCN_ID, l.elevation, l.name,
           CASE WHEN s.latitude IS NULL THEN l.latitude WHEN l.latitude IS NULL THEN s.latitude ELSE least(s.latitude, l.latitude) END AS latitude,
           CASE WHEN s.longitude IS NULL THEN l.longitude WHEN l.longitude IS NULL THEN s.longitude ELSE least(s.longitude, l.longitude) END AS longitude
    FROM (SELECT DISTINCT * FROM subdaily_meta) s
    FULL JOIN (SELECT p.Station_ID, p.GHCN_ID, d.latitude, d.longitude, d.elevation, d.name
               FROM (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL) p
               LEFT JOIN (SELECT DISTINCT * FROM daily_meta) d ON p.GHCN_ID = d.GHCN_ID) l
      ON s.Station_ID = l.Station_ID
)
SELECT * FROM ustations
