-- Lateness of each station's readings in hours.
WITH lags AS (
    SELECT Station_ID, (epoch_us(received_at) - epoch_us(Date_Time_Local)) / 3.6e9 AS lag FROM subdaily_obs
)
SELECT Station_ID, count(*) AS n_rows, count(*) FILTER (WHERE lag > 1) AS n_late_1h,
       count(*) FILTER (WHERE lag > 24) AS n_late_1d, count(*) FILTER (WHERE lag > 720) AS n_late_30d,
       max(lag) AS max_lag_hours, avg(lag) AS mean_lag_hours
FROM lags GROUP BY Station_ID
