-- Per topic of the group-topic bridge: groups, their combined size, their cities.
WITH g AS (SELECT DISTINCT group_id FROM groups_raw WHERE group_id IS NOT NULL),
t AS (SELECT DISTINCT topic_id FROM topics_raw WHERE topic_id IS NOT NULL),
pairs AS (
    SELECT DISTINCT l.group_id, l.topic_id FROM groups_topics_raw l
    JOIN g ON l.group_id = g.group_id JOIN t ON l.topic_id = t.topic_id
), sizes AS (
    SELECT group_id, max(members) AS size FROM groups_raw
    WHERE group_id IS NOT NULL GROUP BY group_id
), cities AS (
    SELECT DISTINCT group_id, upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city
    FROM groups_raw WHERE group_id IS NOT NULL
)
SELECT p.topic_id,
       CAST(count(DISTINCT p.group_id) AS BIGINT) AS groups,
       CAST((SELECT coalesce(sum(coalesce(s.size, 0)), 0) FROM pairs p2
             JOIN sizes s ON p2.group_id = s.group_id WHERE p2.topic_id = p.topic_id) AS BIGINT)
           AS total_members,
       CAST((SELECT count(DISTINCT c.city) FROM pairs p3 JOIN cities c ON p3.group_id = c.group_id
             WHERE p3.topic_id = p.topic_id AND c.city IS NOT NULL AND c.city <> '') AS BIGINT)
           AS cities
FROM pairs p GROUP BY p.topic_id
