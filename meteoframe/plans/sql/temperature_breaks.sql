-- The month at which a station's difference from its neighbours within 100 km shifted most.
WITH t AS (
    SELECT GHCN_ID, date, max(tmax) AS tmax FROM daily_obs WHERE tmax IS NOT NULL AND NOT isnan(tmax) GROUP BY ALL
), l AS (
    SELECT GHCN_ID, avg(latitude) AS lat, avg(longitude) AS lon
    FROM (SELECT DISTINCT * FROM daily_meta) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
), near AS (
    SELECT a.GHCN_ID, b.GHCN_ID AS other FROM l a JOIN l b ON a.GHCN_ID <> b.GHCN_ID
    WHERE 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 100
), diffs AS (
    SELECT t.GHCN_ID, t.date, t.tmax - avg(o.tmax) AS diff
    FROM t JOIN near n ON n.GHCN_ID = t.GHCN_ID JOIN t o ON o.GHCN_ID = n.other AND o.date = t.date
    GROUP BY t.GHCN_ID, t.date, t.tmax
), months AS (SELECT GHCN_ID, date_trunc('month', date) AS month, avg(diff) AS d FROM diffs GROUP BY ALL),
lists AS (
    SELECT GHCN_ID, list(d ORDER BY month) AS d, list(month ORDER BY month) AS m, count(*) AS n
    FROM months GROUP BY GHCN_ID HAVING count(*) >= 12 AND max(d) - min(d) > 1e-9
), cuts AS (
    SELECT GHCN_ID, n, k, m[k + 1] AS break_month, list_avg(d[1:k]) AS a, list_avg(d[k + 1:n]) AS b, list_avg(d) AS mean,
           list_stddev_pop(d) AS spread
    FROM (SELECT *, unnest(range(1, n)) AS k FROM lists)
), scored AS (
    SELECT *, k * pow((a - mean) / spread, 2) + (n - k) * pow((b - mean) / spread, 2) AS statistic FROM cuts
)
SELECT GHCN_ID, n AS n_months, statistic, CAST(break_month AS DATE) AS break_month, b - a AS shift FROM scored
QUALIFY row_number() OVER (PARTITION BY GHCN_ID ORDER BY round(statistic, 9) DESC, k) = 1
