-- Share of each station's wind readings by sector and speed class.
WITH c AS (
    SELECT Station_ID,
           CASE WHEN wind_speed < 0.5 THEN 'calm'
                ELSE (['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW'])
                     [CAST(((floor((wind_direction + 11.25) / 22.5) % 16) + 16) % 16 AS INT) + 1] END AS sector,
           CASE WHEN wind_speed < 0.5 THEN 'calm' WHEN wind_speed < 2 THEN '0.5-2' WHEN wind_speed < 4 THEN '2-4'
                WHEN wind_speed < 6 THEN '4-6' WHEN wind_speed < 8 THEN '6-8' ELSE '8+' END AS speed_class
    FROM subdaily_obs
    WHERE wind_speed IS NOT NULL AND NOT isnan(wind_speed)
      AND (wind_speed < 0.5 OR (wind_direction IS NOT NULL AND NOT isnan(wind_direction)))
), g AS (SELECT Station_ID, sector, speed_class, count(*) AS n_rows FROM c GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY Station_ID) AS share FROM g
