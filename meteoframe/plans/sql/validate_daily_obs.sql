-- Daily rows with impossible or conflicting values, with their sorted reason codes.
WITH versions AS (
    SELECT GHCN_ID, date, count(*) AS n FROM (
        SELECT DISTINCT GHCN_ID, date, tmin, tmax, precip, snow, snwd, tavg FROM daily_obs)
    GROUP BY GHCN_ID, date
), known AS (SELECT DISTINCT GHCN_ID FROM daily_meta),
checked AS (
    SELECT o.GHCN_ID, o.date, o.tmin, o.tmax, o.precip,
        list_sort(list_concat(
            CASE WHEN o.tmin > o.tmax THEN ['tmin_above_tmax'] ELSE [] END,
            CASE WHEN o.tmin < -80 OR o.tmin > 60 OR o.tmax < -80 OR o.tmax > 60 THEN ['temp_range'] ELSE [] END,
            CASE WHEN o.precip < 0 THEN ['precip_negative'] ELSE [] END,
            CASE WHEN o.snow < 0 OR o.snwd < 0 THEN ['snow_negative'] ELSE [] END,
            CASE WHEN v.n > 1 THEN ['conflicting_repeat'] ELSE [] END,
            CASE WHEN k.GHCN_ID IS NULL THEN ['unknown_station'] ELSE [] END
        )) AS reasons
    FROM daily_obs o JOIN versions v ON o.GHCN_ID = v.GHCN_ID AND o.date = v.date
    LEFT JOIN known k ON o.GHCN_ID = k.GHCN_ID
)
SELECT * FROM checked WHERE len(reasons) > 0
