-- Groups labelled by the smallest group reachable through shared members,
-- by recursive reachability over group-to-group links.
WITH RECURSIVE m AS (
    SELECT DISTINCT member_id, group_id FROM members_raw
    WHERE member_id IS NOT NULL AND group_id IS NOT NULL
), gg AS (
    SELECT DISTINCT a.group_id AS src, b.group_id AS dst
    FROM m a JOIN m b ON a.member_id = b.member_id AND a.group_id <> b.group_id
), reach(g, c) AS (
    SELECT DISTINCT group_id, group_id FROM m
    UNION
    SELECT gg.dst, reach.c FROM reach JOIN gg ON reach.g = gg.src
), lab AS (SELECT g, min(c) AS component FROM reach GROUP BY g)
SELECT g AS group_id, component,
       CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_groups
FROM lab
