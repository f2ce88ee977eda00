-- Share of expected readings per station and local day, from the station's usual interval.
WITH zones AS (SELECT Station_ID, min(local_timezone) AS zone FROM subdaily_meta GROUP BY Station_ID),
i AS (SELECT DISTINCT Station_ID, Date_Time_Local AS t FROM subdaily_obs),
steps AS (SELECT Station_ID, epoch_us(lead(t) OVER (PARTITION BY Station_ID ORDER BY t)) - epoch_us(t) AS step FROM i),
modes AS (
    SELECT Station_ID, step FROM (
        SELECT Station_ID, step, row_number() OVER (PARTITION BY Station_ID ORDER BY count(*) DESC, step) AS r
        FROM steps WHERE step IS NOT NULL GROUP BY Station_ID, step) WHERE r = 1
), days AS (
    SELECT i.Station_ID, coalesce(z.zone, 'UTC') AS zone,
           CAST(timezone(coalesce(z.zone, 'UTC'), i.t) AS DATE) AS date, count(*) AS n_instants
    FROM i LEFT JOIN zones z ON i.Station_ID = z.Station_ID GROUP BY ALL
), sized AS (
    SELECT d.*, m.step / 1e6 AS secs,
           epoch(timezone(d.zone, CAST(d.date + 1 AS TIMESTAMP))) - epoch(timezone(d.zone, CAST(d.date AS TIMESTAMP))) AS day_seconds
    FROM days d JOIN modes m ON d.Station_ID = m.Station_ID
)
SELECT Station_ID, date, CAST(floor(secs) AS BIGINT) AS interval_seconds, n_instants,
       CAST(greatest(1, floor(day_seconds / secs)) AS BIGINT) AS expected,
       least(1.0, n_instants / greatest(1, floor(day_seconds / secs))) AS completeness
FROM sized
