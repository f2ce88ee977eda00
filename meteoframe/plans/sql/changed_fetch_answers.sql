-- Sub-daily requests whose answer differs from the one at the time of the request.
WITH req AS (
    SELECT request_id, requested_at, coalesce(tzone_out, 'UTC') AS zone, station_ids,
           list_filter(list_transform(date_range, lambda t: CAST(coalesce(
               CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d') END,
               CASE WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2}') THEN try_strptime(t, '%Y/%m/%d') END,
               CASE WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d') END) AS DATE)),
               lambda d: d IS NOT NULL) AS dates
    FROM fetch_requests WHERE kind = 'subdaily'
), wanted AS (
    SELECT DISTINCT request_id, requested_at, upper(unnest(station_ids)) AS Station_ID,
           timezone(zone, CAST(list_min(dates) AS TIMESTAMP)) AS lo,
           timezone(zone, CAST(list_max(dates) + 1 AS TIMESTAMP)) AS hi
    FROM req WHERE len(dates) > 0
), rows_in AS (
    SELECT w.request_id, w.requested_at, o.* FROM wanted w JOIN subdaily_obs o
    ON o.Station_ID = w.Station_ID AND o.Date_Time_Local BETWEEN w.lo AND w.hi
), ranked AS (
    SELECT *, received_at <= requested_at AS was_there,
           row_number() OVER (PARTITION BY request_id, Station_ID, Date_Time_Local, received_at <= requested_at
               ORDER BY received_at DESC, air_temp DESC NULLS LAST, dew_point_temperature DESC NULLS LAST,
               relative_humidity DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST,
               wind_gust DESC NULLS LAST, sea_level_pressure DESC NULLS LAST, precip DESC NULLS LAST) AS place
    FROM rows_in
), before AS (SELECT * FROM ranked WHERE was_there AND place = 1),
after AS (SELECT * FROM ranked WHERE NOT was_there AND place = 1),
pairs AS (
    SELECT coalesce(b.request_id, a.request_id) AS request_id, b.request_id IS NOT NULL AS had,
           a.request_id IS NOT NULL AND b.request_id IS NULL AS added, a.received_at,
           a.request_id IS NOT NULL AND b.request_id IS NOT NULL AND (
               a.air_temp IS DISTINCT FROM b.air_temp OR a.dew_point_temperature IS DISTINCT FROM b.dew_point_temperature
               OR a.relative_humidity IS DISTINCT FROM b.relative_humidity OR a.wind_speed IS DISTINCT FROM b.wind_speed
               OR a.wind_direction IS DISTINCT FROM b.wind_direction OR a.wind_gust IS DISTINCT FROM b.wind_gust
               OR a.sea_level_pressure IS DISTINCT FROM b.sea_level_pressure OR a.precip IS DISTINCT FROM b.precip) AS changed
    FROM before b FULL JOIN after a
    ON a.request_id = b.request_id AND a.Station_ID = b.Station_ID AND a.Date_Time_Local = b.Date_Time_Local
)
SELECT request_id, count(*) FILTER (WHERE had) AS n_then, count(*) FILTER (WHERE added) AS n_added,
       count(*) FILTER (WHERE changed) AS n_changed, max(received_at) FILTER (WHERE added OR changed) AS last_change
FROM pairs GROUP BY request_id HAVING count(*) FILTER (WHERE added OR changed) > 0
