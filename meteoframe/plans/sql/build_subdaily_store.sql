-- One station row per raw sub-daily station file, from its header lines.
WITH lines AS (
    SELECT file_name, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM subdaily_raw WHERE ends_with(file_name, '.csv')
), kv AS (
    SELECT file_name, regexp_extract(text, '^#\s*([^:]+?)\s*:\s?(.*)$', 1) AS k,
           nullif(regexp_extract(text, '^#\s*([^:]+?)\s*:\s?(.*)$', 2), '') AS v
    FROM lines WHERE starts_with(text, '#')
)
SELECT max(v) FILTER (WHERE k = 'STATION') AS Station_ID,
       max(v) FILTER (WHERE k = 'STATION NAME') AS Station_Name,
       try_cast(trim(max(v) FILTER (WHERE k = 'LATITUDE')) AS DOUBLE) AS latitude,
       try_cast(trim(max(v) FILTER (WHERE k = 'LONGITUDE')) AS DOUBLE) AS longitude,
       try_cast(trim(max(v) FILTER (WHERE k = 'ELEVATION [ft]')) AS DOUBLE) AS elevation_ft,
       max(v) FILTER (WHERE k = 'STATE') AS state,
       max(v) FILTER (WHERE k = 'LOCAL TIMEZONE') AS local_timezone
FROM (SELECT DISTINCT file_name FROM lines) f LEFT JOIN kv USING (file_name) GROUP BY file_name
