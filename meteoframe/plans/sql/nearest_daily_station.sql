-- The nearest daily-network station of every located sub-daily station.
WITH sl AS (SELECT Station_ID, avg(latitude) AS lat, avg(longitude) AS lon FROM (SELECT DISTINCT * FROM subdaily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY Station_ID),
dl AS (SELECT GHCN_ID, avg(latitude) AS lat, avg(longitude) AS lon FROM (SELECT DISTINCT * FROM daily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY GHCN_ID)
SELECT sl.Station_ID, dl.GHCN_ID, 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(dl.lat - sl.lat) / 2), 2) + cos(radians(sl.lat)) * cos(radians(dl.lat)) * pow(sin(radians(dl.lon - sl.lon) / 2), 2)))) AS distance_km
FROM sl CROSS JOIN dl
QUALIFY row_number() OVER (PARTITION BY sl.Station_ID ORDER BY 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(dl.lat - sl.lat) / 2), 2) + cos(radians(sl.lat)) * cos(radians(dl.lat)) * pow(sin(radians(dl.lon - sl.lon) / 2), 2)))), dl.GHCN_ID) = 1
