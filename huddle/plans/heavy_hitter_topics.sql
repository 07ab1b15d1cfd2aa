-- Topics holding at least 1% of all interest rows, with their row counts.
WITH c AS (
    SELECT topic_id, count(*) AS n FROM members_topics_raw
    WHERE topic_id IS NOT NULL GROUP BY topic_id
)
SELECT topic_id, CAST(n AS BIGINT) AS approx_rows FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
