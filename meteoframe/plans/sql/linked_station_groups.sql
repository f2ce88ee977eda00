-- Stations grouped by crosswalk links; each group is named by its smallest Station_ID.
WITH RECURSIVE edges AS (SELECT DISTINCT Station_ID AS s, GHCN_ID AS g FROM crosswalk WHERE GHCN_ID IS NOT NULL),
links AS (
    SELECT DISTINCT a.s AS s1, b.s AS s2 FROM edges a JOIN edges b ON a.g = b.g
), reach(s, r) AS (
    SELECT DISTINCT Station_ID, Station_ID FROM crosswalk
    UNION
    SELECT reach.s, links.s2 FROM reach JOIN links ON reach.r = links.s1
), lab AS (SELECT s, min(r) AS label FROM reach GROUP BY s),
nodes AS (
    SELECT s AS node_id, 'subdaily' AS kind, label AS group_id FROM lab
    UNION ALL
    SELECT e.g, 'daily', min(l.label) FROM edges e JOIN lab l ON e.s = l.s GROUP BY e.g
)
SELECT node_id, kind, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM nodes
