-- Each logged request's valid dates, zone and the instants they select.
WITH b AS (
    SELECT request_id, kind, station_ids, coalesce(tzone_out, 'UTC') AS zone,
           list_filter(list_transform(date_range, lambda x: CAST(coalesce(try_strptime(x, '%Y-%m-%d'), try_strptime(x, '%Y/%m/%d'), try_strptime(x, '%Y%m%d')) AS DATE)), lambda x: x IS NOT NULL) AS valid,
           len(date_range) AS n
    FROM fetch_requests
), bounds AS (
    SELECT request_id, kind, station_ids, zone, list_min(valid) AS first_date, list_max(valid) AS last_date,
           CAST(len(valid) AS INT) AS n_valid, CAST(n - len(valid) AS INT) AS n_invalid FROM b
)
SELECT request_id, first_date, last_date, zone,
       timezone(zone, CAST(first_date AS TIMESTAMP)) AS lo_instant,
       timezone(zone, CAST(last_date + 1 AS TIMESTAMP)) AS hi_instant, n_valid, n_invalid
FROM bounds
