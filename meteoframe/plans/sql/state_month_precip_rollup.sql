-- Precipitation by state and UTC month with state subtotals and a grand total.
WITH s AS (SELECT Station_ID, min(state) AS state FROM subdaily_meta GROUP BY Station_ID),
r AS (
    SELECT o.Station_ID, s.state, strftime(timezone('UTC', o.Date_Time_Local), '%Y-%m') AS month,
           CASE WHEN NOT isnan(o.precip) THEN o.precip END AS precip
    FROM subdaily_obs o LEFT JOIN s ON o.Station_ID = s.Station_ID
)
SELECT CASE GROUPING(state, month) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, month, sum(precip) AS precip_total, count(DISTINCT Station_ID) AS n_stations
FROM r GROUP BY ROLLUP (state, month)
