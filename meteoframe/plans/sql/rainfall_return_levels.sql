-- Greatest rain within 1, 6 and 24 hours per station, and Gumbel levels for 10 and 100 years.
WITH latest AS (
    SELECT * FROM subdaily_obs QUALIFY row_number() OVER (
        PARTITION BY Station_ID, Date_Time_Local ORDER BY received_at DESC,
        air_temp DESC NULLS LAST, dew_point_temperature DESC NULLS LAST, relative_humidity DESC NULLS LAST,
        wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST, wind_gust DESC NULLS LAST,
        sea_level_pressure DESC NULLS LAST, precip DESC NULLS LAST) = 1
), rain AS (
    SELECT Station_ID, epoch_us(Date_Time_Local) AS t, precip FROM latest WHERE NOT isnan(precip) AND precip >= 0
), totals AS (
    SELECT Station_ID, t, unnest([1, 6, 24]) AS hours, unnest([
        sum(precip) OVER (PARTITION BY Station_ID ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
        sum(precip) OVER (PARTITION BY Station_ID ORDER BY t RANGE BETWEEN 21599999999 PRECEDING AND CURRENT ROW),
        sum(precip) OVER (PARTITION BY Station_ID ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)]) AS total
    FROM rain
), yearly AS (
    SELECT Station_ID, hours, year(make_timestamp(t)) AS y, max(total) AS most FROM totals GROUP BY ALL
)
SELECT Station_ID, hours, count(*) AS n_years, max(most) AS max_total,
       avg(most) - stddev_samp(most) * sqrt(6) / pi() * (0.5772 + ln(-ln(1 - 1.0 / 10))) AS level_10y,
       avg(most) - stddev_samp(most) * sqrt(6) / pi() * (0.5772 + ln(-ln(1 - 1.0 / 100))) AS level_100y
FROM yearly GROUP BY Station_ID, hours
