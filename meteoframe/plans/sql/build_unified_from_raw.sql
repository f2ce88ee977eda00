-- The whole build from raw files: readings, station rows and daily rows loaded from the raw
-- tables, then unified through the crosswalk.
WITH lines AS (
    SELECT file_name, line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM subdaily_raw WHERE ends_with(file_name, '.csv')
), hdr AS (
    SELECT file_name, arg_min(text, line_no) AS header, min(line_no) AS hno
    FROM lines WHERE NOT starts_with(text, '#') AND trim(text) <> '' GROUP BY file_name
), cells AS (
    SELECT l.file_name, l.line_no, string_split(l.text, ',') AS v,
           list_transform(string_split(h.header, ','), lambda x: trim(x)) AS names
    FROM lines l JOIN hdr h ON l.file_name = h.file_name
    WHERE l.line_no > h.hno AND trim(l.text) <> ''
), parsed AS (
    SELECT file_name, line_no, v[list_position(names, 'Station_ID')] AS Station_ID,
           CAST(try_strptime(trim(v[list_position(names, 'Date_Time')]), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMPTZ) AS Date_Time_Local,
           try_cast(trim(v[list_position(names, 'air_temp')]) AS DOUBLE) AS a,
           try_cast(trim(v[list_position(names, 'precip')]) AS DOUBLE) AS p,
           try_cast(trim(v[list_position(names, 'relative_humidity')]) AS DOUBLE) AS h,
           try_cast(trim(v[list_position(names, 'wind_speed')]) AS DOUBLE) AS w
    FROM cells
), readings AS (
    SELECT file_name, Station_ID, Date_Time_Local,
           CASE WHEN NOT isnan(a) THEN a END AS air_temp, CASE WHEN NOT isnan(p) THEN p END AS precip,
           CASE WHEN NOT isnan(h) THEN h END AS relative_humidity, CASE WHEN NOT isnan(w) THEN w END AS wind_speed
    FROM parsed WHERE Date_Time_Local IS NOT NULL
),
hlines AS (
    SELECT file_name, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM subdaily_raw WHERE ends_with(file_name, '.csv')
), kv AS (
    SELECT file_name, regexp_extract(text, '^#\s*([^:]+?)\s*:\s?(.*)$', 1) AS k,
           nullif(regexp_extract(text, '^#\s*([^:]+?)\s*:\s?(.*)$', 2), '') AS v
    FROM hlines WHERE starts_with(text, '#')
),
raw_meta AS (
SELECT max(v) FILTER (WHERE k = 'STATION') AS Station_ID,
       max(v) FILTER (WHERE k = 'STATION NAME') AS Station_Name,
       try_cast(trim(max(v) FILTER (WHERE k = 'LATITUDE')) AS DOUBLE) AS latitude,
       try_cast(trim(max(v) FILTER (WHERE k = 'LONGITUDE')) AS DOUBLE) AS longitude,
       try_cast(trim(max(v) FILTER (WHERE k = 'ELEVATION [ft]')) AS DOUBLE) AS elevation_ft,
       max(v) FILTER (WHERE k = 'STATE') AS state,
       max(v) FILTER (WHERE k = 'LOCAL TIMEZONE') AS local_timezone
FROM (SELECT DISTINCT file_name FROM hlines) f LEFT JOIN kv USING (file_name) GROUP BY file_name
),
raw_obs AS (SELECT Station_ID, Date_Time_Local, air_temp, precip FROM readings),
drows AS (
    SELECT STATION AS GHCN_ID, CAST(try_strptime(DATE, '%Y-%m-%d') AS DATE) AS date,
           try_cast(trim(TMIN, ' ') AS DOUBLE) AS tmin, try_cast(trim(TMAX, ' ') AS DOUBLE) AS tmax,
           try_cast(trim(PRCP, ' ') AS DOUBLE) AS precip, try_cast(trim(SNOW, ' ') AS DOUBLE) AS snow,
           try_cast(trim(SNWD, ' ') AS DOUBLE) AS snwd, try_cast(trim(TAVG, ' ') AS DOUBLE) AS tavg,
           try_cast(trim(LATITUDE, ' ') AS DOUBLE) AS latitude, try_cast(trim(LONGITUDE, ' ') AS DOUBLE) AS longitude,
           try_cast(trim(ELEVATION, ' ') AS DOUBLE) AS elevation, NAME AS name
    FROM daily_raw WHERE ends_with(file_name, '.csv') AND try_strptime(DATE, '%Y-%m-%d') IS NOT NULL
),
raw_daily AS (SELECT GHCN_ID, date, tmin, tmax, precip, snow, snwd, tavg FROM drows),
zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM raw_meta GROUP BY Station_ID),
r AS (
    SELECT o.Station_ID, CAST(timezone(coalesce(z.zone, 'UTC'), o.Date_Time_Local) AS DATE) AS date,
           min(CASE WHEN NOT isnan(o.air_temp) THEN o.air_temp END) AS tmin,
           max(CASE WHEN NOT isnan(o.air_temp) THEN o.air_temp END) AS tmax,
           sum(CASE WHEN NOT isnan(o.precip) THEN o.precip END) AS precip
    FROM raw_obs o LEFT JOIN zones z ON o.Station_ID = z.Station_ID GROUP BY ALL
), pairs AS (SELECT DISTINCT Station_ID, GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL),
dd AS (
    SELECT p.Station_ID, o.date, max(o.tmin) AS tmin, max(o.tmax) AS tmax, max(o.precip) AS precip,
           max(o.snow) AS snow, max(o.snwd) AS snwd, max(o.tavg) AS tavg
    FROM pairs p JOIN raw_daily o ON p.GHCN_ID = o.GHCN_ID GROUP BY ALL
), hs AS (SELECT DISTINCT Station_ID FROM raw_obs),
unified AS (
    SELECT coalesce(r.Station_ID, dd.Station_ID) AS Station_ID, coalesce(r.date, dd.date) AS date,
           coalesce(dd.tmin, r.tmin) AS tmin, coalesce(dd.tmax, r.tmax) AS tmax,
           coalesce(dd.precip, r.precip) AS precip,
           CASE WHEN hs.Station_ID IS NULL THEN dd.snow END AS snow,
           CASE WHEN hs.Station_ID IS NULL THEN dd.snwd END AS snwd,
           CASE WHEN hs.Station_ID IS NULL THEN dd.tavg END AS tavg
    FROM r FULL JOIN dd ON r.Station_ID = dd.Station_ID AND r.date = dd.date
    LEFT JOIN hs ON hs.Station_ID = coalesce(r.Station_ID, dd.Station_ID)
)
SELECT * FROM unified
