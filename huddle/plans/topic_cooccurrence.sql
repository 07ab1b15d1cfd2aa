-- Topic pairs carried by at least 3 common groups, with lift.
WITH gt AS (
    SELECT DISTINCT group_id, topic_id FROM groups_topics_raw
    WHERE group_id IS NOT NULL AND topic_id IS NOT NULL
), n AS (SELECT topic_id, count(*) AS ng FROM gt GROUP BY topic_id),
tot AS (SELECT count(DISTINCT group_id) AS g FROM gt),
p AS (
    SELECT a.topic_id AS t1, b.topic_id AS t2, count(*) AS groups
    FROM gt a JOIN gt b ON a.group_id = b.group_id AND a.topic_id < b.topic_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.t1, p.t2, CAST(p.groups AS BIGINT) AS groups,
       CAST(p.groups AS DOUBLE) * tot.g / (n1.ng * n2.ng) AS lift
FROM p JOIN n n1 ON p.t1 = n1.topic_id JOIN n n2 ON p.t2 = n2.topic_id CROSS JOIN tot
