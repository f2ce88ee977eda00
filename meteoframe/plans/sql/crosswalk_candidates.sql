-- Every sub-daily and daily station pair within ten kilometres, marked if linked.
WITH sl AS (SELECT Station_ID, avg(latitude) AS lat, avg(longitude) AS lon FROM (SELECT DISTINCT * FROM subdaily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY Station_ID),
dl AS (SELECT GHCN_ID, avg(latitude) AS lat, avg(longitude) AS lon FROM (SELECT DISTINCT * FROM daily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY GHCN_ID), pairs AS (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL)
SELECT sl.Station_ID, dl.GHCN_ID, 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(dl.lat - sl.lat) / 2), 2) + cos(radians(sl.lat)) * cos(radians(dl.lat)) * pow(sin(radians(dl.lon - sl.lon) / 2), 2)))) AS distance_km,
       EXISTS (SELECT 1 FROM pairs p WHERE p.Station_ID = sl.Station_ID AND p.GHCN_ID = dl.GHCN_ID) AS linked
FROM sl CROSS JOIN dl WHERE 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(dl.lat - sl.lat) / 2), 2) + cos(radians(sl.lat)) * cos(radians(dl.lat)) * pow(sin(radians(dl.lon - sl.lon) / 2), 2)))) <= 10
