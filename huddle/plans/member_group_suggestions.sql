-- Up to three unjoined groups per member, by shared topics (at least 2).
WITH it AS (
    SELECT DISTINCT member_id, topic_id FROM members_topics_raw
    WHERE member_id IS NOT NULL AND topic_id IS NOT NULL
), gt AS (
    SELECT DISTINCT group_id, topic_id FROM groups_topics_raw
    WHERE group_id IS NOT NULL AND topic_id IS NOT NULL
), s AS (
    SELECT it.member_id, gt.group_id, count(*) AS shared
    FROM it JOIN gt ON it.topic_id = gt.topic_id GROUP BY 1, 2 HAVING count(*) >= 2
), c AS (
    SELECT s.* FROM s WHERE NOT EXISTS (
        SELECT 1 FROM members_raw m WHERE m.member_id = s.member_id AND m.group_id = s.group_id)
), r AS (
    SELECT member_id, group_id, shared,
           row_number() OVER (PARTITION BY member_id ORDER BY shared DESC, group_id) AS position
    FROM c
)
SELECT member_id, CAST(position AS INTEGER) AS position, group_id, CAST(shared AS BIGINT) AS shared
FROM r WHERE position <= 3
