-- The 100 topics with most distinct interested members.
WITH c AS (
    SELECT topic_id, count(DISTINCT member_id) AS members
    FROM members_topics_raw WHERE member_id IS NOT NULL AND topic_id IS NOT NULL
    GROUP BY topic_id
), n AS (
    SELECT topic_id, min(topic_name) AS topic_name FROM topics_raw
    WHERE topic_id IS NOT NULL GROUP BY topic_id
), r AS (
    SELECT c.topic_id, n.topic_name, CAST(c.members AS BIGINT) AS members,
           CAST(row_number() OVER (ORDER BY c.members DESC, c.topic_id) AS INTEGER) AS position
    FROM c JOIN n ON c.topic_id = n.topic_id
)
SELECT * FROM r WHERE position <= 100
