-- One row per reading and measure of its raw file, for every measure in the file's own header.
WITH lines AS (
    SELECT file_name, line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM subdaily_raw WHERE ends_with(file_name, '.csv')
), hdr AS (
    SELECT file_name, min(line_no) AS hno,
           list_transform(string_split(arg_min(text, line_no), ','), lambda x: trim(x)) AS names
    FROM lines WHERE NOT starts_with(text, '#') AND trim(text) <> '' GROUP BY file_name
), cells AS (
    SELECT l.file_name, l.line_no, string_split(l.text, ',') AS v, h.names,
           unnest(range(1, len(h.names) + 1)) AS i
    FROM lines l JOIN hdr h ON l.file_name = h.file_name WHERE l.line_no > h.hno AND trim(l.text) <> ''
)
SELECT file_name, line_no, names[i] AS measure, v[list_position(names, 'Station_ID')] AS Station_ID,
       CAST(try_strptime(trim(v[list_position(names, 'Date_Time')]), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMPTZ) AS Date_Time_Local,
       CASE WHEN regexp_full_match(trim(v[i]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(v[i]) AS DOUBLE) END AS value
FROM cells
WHERE names[i] NOT IN ('', 'Station_ID', 'Date_Time')
  AND try_strptime(trim(v[list_position(names, 'Date_Time')]), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
