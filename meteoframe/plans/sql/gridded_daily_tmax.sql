-- Maximum temperature of every half-degree cell with a station within 100 km, each cell tried
-- with each station.
WITH zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
points AS (
    SELECT 'daily' AS network, GHCN_ID AS id, date, max(tmax) AS t FROM daily_obs
    WHERE tmax IS NOT NULL AND NOT isnan(tmax) GROUP BY ALL
    UNION ALL
    SELECT 'subdaily', o.Station_ID, CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE), max(o.air_temp)
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID
    WHERE o.air_temp IS NOT NULL AND NOT isnan(o.air_temp) GROUP BY ALL
), places AS (
    SELECT 'daily' AS network, GHCN_ID AS id, avg(latitude) AS lat, avg(longitude) AS lon
    FROM (SELECT DISTINCT * FROM daily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'subdaily', Station_ID, avg(latitude), avg(longitude)
    FROM (SELECT DISTINCT * FROM subdaily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT i / 2.0 + 0.25 AS cell_lat, j / 2.0 + 0.25 AS cell_lon FROM range(-180, 180) a(i), range(-360, 360) b(j)
), near AS (
    SELECT *, 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(cell_lat - lat) / 2), 2)
              + cos(radians(lat)) * cos(radians(cell_lat)) * pow(sin(radians(cell_lon - lon) / 2), 2)))) AS d
    FROM places, cells
)
SELECT p.date, n.cell_lat, n.cell_lon,
       CASE WHEN min(n.d) = 0 THEN avg(p.t) FILTER (WHERE n.d = 0)
            ELSE sum(p.t / (n.d * n.d)) / sum(1 / (n.d * n.d)) END AS tmax_est,
       count(*) AS n_points, min(n.d) AS nearest_km
FROM near n JOIN points p ON p.network = n.network AND p.id = n.id WHERE n.d <= 100
GROUP BY ALL
