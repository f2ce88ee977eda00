-- Every station file loaded exactly once: the readings of all files with their file name.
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
)
SELECT file_name, Station_ID, Date_Time_Local, air_temp, precip, relative_humidity, wind_speed FROM readings
