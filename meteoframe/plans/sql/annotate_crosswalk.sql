-- Every distinct sub-daily station row with each linked daily-network ID.
WITH pairs AS (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL)
SELECT m.*, p.GHCN_ID FROM (SELECT DISTINCT * FROM subdaily_meta) m
LEFT JOIN pairs p ON m.Station_ID = p.Station_ID
