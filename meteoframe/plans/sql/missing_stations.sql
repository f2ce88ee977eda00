-- Linked pairs whose daily-network station has no data in any table.
SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk
WHERE GHCN_ID IS NOT NULL
  AND GHCN_ID NOT IN (SELECT GHCN_ID FROM daily_meta)
  AND GHCN_ID NOT IN (SELECT GHCN_ID FROM daily_obs)
  AND GHCN_ID NOT IN (SELECT STATION FROM daily_raw WHERE file_name LIKE '%.csv')
