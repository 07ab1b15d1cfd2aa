-- Share of each member's interests covered by the topics of their groups.
WITH it AS (
    SELECT DISTINCT member_id, topic_id FROM members_topics_raw
    WHERE member_id IS NOT NULL AND topic_id IS NOT NULL
), gt AS (
    SELECT DISTINCT group_id, topic_id FROM groups_topics_raw
    WHERE group_id IS NOT NULL AND topic_id IS NOT NULL
), mg AS (
    SELECT DISTINCT member_id, group_id FROM members_raw
    WHERE member_id IS NOT NULL AND group_id IS NOT NULL
), cov AS (
    SELECT DISTINCT it.member_id, it.topic_id FROM it
    JOIN mg ON it.member_id = mg.member_id
    JOIN gt ON gt.group_id = mg.group_id AND gt.topic_id = it.topic_id
)
SELECT i.member_id, CAST(count(*) AS BIGINT) AS interests,
       CAST(count(c.topic_id) AS BIGINT) AS covered,
       CAST(count(c.topic_id) AS DOUBLE) / count(*) AS share
FROM it i LEFT JOIN cov c ON i.member_id = c.member_id AND i.topic_id = c.topic_id
GROUP BY i.member_id
