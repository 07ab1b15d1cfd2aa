-- Rows, NULL keys, distinct keys, repeated rows and conflicting keys per raw table.
SELECT 'categories_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(category_id AS VARCHAR)) FILTER (WHERE category_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM categories_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT category_id FROM (SELECT DISTINCT * FROM categories_raw)
             WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM categories_raw
UNION ALL
SELECT 'cities_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(city_id AS VARCHAR)) FILTER (WHERE city_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cities_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT city_id FROM (SELECT DISTINCT * FROM cities_raw)
             WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM cities_raw
UNION ALL
SELECT 'topics_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE topic_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(topic_id AS VARCHAR)) FILTER (WHERE topic_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM topics_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT topic_id FROM (SELECT DISTINCT * FROM topics_raw)
             WHERE topic_id IS NOT NULL GROUP BY topic_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM topics_raw
UNION ALL
SELECT 'groups_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE group_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(group_id AS VARCHAR)) FILTER (WHERE group_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM groups_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT group_id FROM (SELECT DISTINCT * FROM groups_raw)
             WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM groups_raw
UNION ALL
SELECT 'venues_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE venue_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(venue_id AS VARCHAR)) FILTER (WHERE venue_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM venues_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT venue_id FROM (SELECT DISTINCT * FROM venues_raw)
             WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM venues_raw
UNION ALL
SELECT 'events_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(event_id AS VARCHAR)) FILTER (WHERE event_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM events_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT event_id FROM (SELECT DISTINCT * FROM events_raw)
             WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM events_raw
UNION ALL
SELECT 'members_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE member_id IS NULL OR group_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(member_id AS VARCHAR) || '|' || CAST(group_id AS VARCHAR)) FILTER (WHERE member_id IS NOT NULL AND group_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT member_id, group_id FROM (SELECT DISTINCT * FROM members_raw)
             WHERE member_id IS NOT NULL AND group_id IS NOT NULL GROUP BY member_id, group_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM members_raw
UNION ALL
SELECT 'groups_topics_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE group_id IS NULL OR topic_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(group_id AS VARCHAR) || '|' || CAST(topic_id AS VARCHAR)) FILTER (WHERE group_id IS NOT NULL AND topic_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM groups_topics_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT group_id, topic_id FROM (SELECT DISTINCT * FROM groups_topics_raw)
             WHERE group_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY group_id, topic_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM groups_topics_raw
UNION ALL
SELECT 'members_topics_raw' AS table_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE member_id IS NULL OR topic_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT CAST(member_id AS VARCHAR) || '|' || CAST(topic_id AS VARCHAR)) FILTER (WHERE member_id IS NOT NULL AND topic_id IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members_topics_raw)) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT member_id, topic_id FROM (SELECT DISTINCT * FROM members_topics_raw)
             WHERE member_id IS NOT NULL AND topic_id IS NOT NULL GROUP BY member_id, topic_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM members_topics_raw
