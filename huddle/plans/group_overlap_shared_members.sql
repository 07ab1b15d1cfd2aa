-- Group pairs with at least 20 shared members, with Jaccard similarity.
WITH m AS (
    SELECT DISTINCT member_id, group_id FROM members_raw
    WHERE member_id IS NOT NULL AND group_id IS NOT NULL
), s AS (SELECT group_id, count(*) AS n FROM m GROUP BY group_id),
p AS (
    SELECT a.group_id AS g1, b.group_id AS g2, count(*) AS shared
    FROM m a JOIN m b ON a.member_id = b.member_id AND a.group_id < b.group_id
    GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.g1, p.g2, CAST(p.shared AS BIGINT) AS shared,
       CAST(p.shared AS DOUBLE) / (s1.n + s2.n - p.shared) AS jaccard
FROM p JOIN s s1 ON p.g1 = s1.group_id JOIN s s2 ON p.g2 = s2.group_id
