-- Closest distance and its elevation mismatch for each linked pair; far links are suspect.
WITH pairs AS (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL),
combos AS (
    SELECT p.Station_ID, p.GHCN_ID, 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(d.latitude - s.latitude) / 2), 2) + cos(radians(s.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - s.longitude) / 2), 2)))) AS dist,
           s.elevation_ft * 0.3048 - d.elevation AS ediff
    FROM pairs p JOIN subdaily_meta s ON p.Station_ID = s.Station_ID JOIN daily_meta d ON p.GHCN_ID = d.GHCN_ID
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
)
SELECT Station_ID, GHCN_ID, dist AS distance_km, ediff AS elevation_diff_m, dist > 5 AS suspect FROM combos
QUALIFY row_number() OVER (PARTITION BY Station_ID, GHCN_ID ORDER BY dist, ediff IS NULL, abs(ediff)) = 1
