-- Stations whose stored rows disagree, with the attributes that differ.
WITH d AS (SELECT DISTINCT * FROM subdaily_meta),
g AS (
    SELECT Station_ID, count(*) AS n_distinct,
           count(DISTINCT coalesce(Station_Name, '<null>')) + 0 AS a1,
           count(DISTINCT coalesce(CAST(latitude AS VARCHAR), '<null>')) AS a2,
           count(DISTINCT coalesce(CAST(longitude AS VARCHAR), '<null>')) AS a3,
           count(DISTINCT coalesce(CAST(elevation_ft AS VARCHAR), '<null>')) AS a4,
           count(DISTINCT coalesce(state, '<null>')) AS a5,
           count(DISTINCT coalesce(local_timezone, '<null>')) AS a6
    FROM d GROUP BY Station_ID
), n AS (SELECT Station_ID, count(*) AS n_rows FROM subdaily_meta GROUP BY Station_ID)
SELECT g.Station_ID, n.n_rows, g.n_distinct,
       list_sort(list_concat(
           CASE WHEN a1 > 1 THEN ['Station_Name'] ELSE [] END,
           CASE WHEN a2 > 1 THEN ['latitude'] ELSE [] END,
           CASE WHEN a3 > 1 THEN ['longitude'] ELSE [] END,
           CASE WHEN a4 > 1 THEN ['elevation_ft'] ELSE [] END,
           CASE WHEN a5 > 1 THEN ['state'] ELSE [] END,
           CASE WHEN a6 > 1 THEN ['local_timezone'] ELSE [] END)) AS differing
FROM g JOIN n ON g.Station_ID = n.Station_ID WHERE g.n_distinct >= 2
