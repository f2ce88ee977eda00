-- Day-by-day summed sub-daily against daily-network precipitation for linked pairs.
WITH m AS (SELECT GHCN_ID, date, max(tmin) AS tmin, max(tmax) AS tmax, max(precip) AS precip FROM daily_obs GROUP BY GHCN_ID, date), zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
r AS (
    SELECT o.Station_ID, CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS date,
           min(CASE WHEN NOT isnan(o.air_temp) THEN o.air_temp END) AS tmin,
           max(CASE WHEN NOT isnan(o.air_temp) THEN o.air_temp END) AS tmax,
           sum(CASE WHEN NOT isnan(o.precip) THEN o.precip END) AS precip
    FROM subdaily_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID GROUP BY ALL
), pairs AS (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL)
SELECT p.Station_ID, p.GHCN_ID, r.date, r.precip AS subdaily_precip, m.precip AS daily_precip,
       r.precip - m.precip AS diff,
       abs(r.precip - m.precip) > 2.0 AND abs(r.precip - m.precip) > 0.25 * greatest(r.precip, m.precip) AS mismatch
FROM pairs p JOIN r ON p.Station_ID = r.Station_ID JOIN m ON m.GHCN_ID = p.GHCN_ID AND m.date = r.date
WHERE r.precip IS NOT NULL AND m.precip IS NOT NULL
