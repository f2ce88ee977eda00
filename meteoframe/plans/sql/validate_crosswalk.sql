-- Audit of every distinct crosswalk pair.
WITH pairs AS (
    SELECT Station_ID, GHCN_ID, count(*) AS n_rows FROM crosswalk GROUP BY Station_ID, GHCN_ID
), many AS (
    SELECT Station_ID, count(DISTINCT GHCN_ID) AS n FROM crosswalk WHERE GHCN_ID IS NOT NULL GROUP BY Station_ID
), sub AS (
    SELECT Station_ID FROM subdaily_meta UNION SELECT Station_ID FROM subdaily_obs
), daily AS (
    SELECT GHCN_ID FROM daily_meta UNION SELECT GHCN_ID FROM daily_obs
)
SELECT p.Station_ID, p.GHCN_ID, p.n_rows,
    list_sort(list_concat(
        CASE WHEN p.GHCN_ID IS NULL THEN ['null_ghcn'] ELSE [] END,
        CASE WHEN p.n_rows > 1 THEN ['repeated'] ELSE [] END,
        CASE WHEN m.n >= 2 THEN ['many_ghcn'] ELSE [] END,
        CASE WHEN p.Station_ID <> upper(trim(p.Station_ID))
                  OR (p.GHCN_ID IS NOT NULL AND p.GHCN_ID <> upper(trim(p.GHCN_ID))) THEN ['not_normalized'] ELSE [] END,
        CASE WHEN p.Station_ID NOT IN (SELECT Station_ID FROM sub) THEN ['unknown_subdaily'] ELSE [] END,
        CASE WHEN p.GHCN_ID IS NOT NULL AND p.GHCN_ID NOT IN (SELECT GHCN_ID FROM daily) THEN ['unknown_daily'] ELSE [] END
    )) AS issues
FROM pairs p LEFT JOIN many m ON p.Station_ID = m.Station_ID
