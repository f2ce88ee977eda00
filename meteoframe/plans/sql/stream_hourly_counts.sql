-- Per station and UTC hour, readings received by six hours after the hour ends.
SELECT Station_ID, to_timestamp(floor(epoch(Date_Time_Local) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(Date_Time_Local) / 3600) * 3600) + INTERVAL 1 HOUR AS window_end, count(*) AS n_rows,
       avg(CASE WHEN NOT isnan(air_temp) THEN air_temp END) AS mean_air_temp
FROM subdaily_obs
WHERE received_at <= to_timestamp(floor(epoch(Date_Time_Local) / 3600) * 3600) + INTERVAL 7 HOUR
GROUP BY Station_ID, to_timestamp(floor(epoch(Date_Time_Local) / 3600) * 3600)
