-- Inverse-distance-squared estimates of missing daily maxima from stations within 50 km.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip FROM daily_obs GROUP BY GHCN_ID, date), dl AS (SELECT GHCN_ID, avg(latitude) AS lat, avg(longitude) AS lon FROM (SELECT DISTINCT * FROM daily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY GHCN_ID),
near AS (
    SELECT a.GHCN_ID, b.GHCN_ID AS nbr, 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d
    FROM dl a JOIN dl b ON a.GHCN_ID <> b.GHCN_ID WHERE 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50
), votes AS (
    SELECT t.GHCN_ID, t.date, n.d, k.tmax
    FROM m t JOIN near n ON t.GHCN_ID = n.GHCN_ID JOIN m k ON k.GHCN_ID = n.nbr AND k.date = t.date
    WHERE t.tmax IS NULL AND k.tmax IS NOT NULL
)
SELECT GHCN_ID, date,
       CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(tmax) FILTER (WHERE d = 0)
            ELSE sum(tmax / (d * d)) / sum(1 / (d * d)) END AS tmax_est,
       count(*) AS n_neighbors
FROM votes GROUP BY GHCN_ID, date
