-- The ten most requested station IDs per request kind.
WITH ids AS (SELECT DISTINCT request_id, kind, upper(unnest(station_ids)) AS Station_ID FROM fetch_requests),
c AS (SELECT kind, Station_ID, count(*) AS n_requests FROM ids GROUP BY ALL)
SELECT kind, CAST(rank AS INT) AS rank, Station_ID, n_requests FROM (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n_requests DESC, Station_ID) AS rank FROM c)
WHERE rank <= 10
