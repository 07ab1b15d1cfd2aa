-- Child rows whose reference finds no parent, per relationship.
WITH rel AS (
    SELECT 'events_raw.group_id->groups_raw' AS relationship, e.group_id AS ref,
           EXISTS (SELECT 1 FROM groups_raw p WHERE p.group_id = e.group_id) AS found
    FROM events_raw e
    UNION ALL
    SELECT 'events_raw.venue_id->venues_raw', e.venue_id,
           EXISTS (SELECT 1 FROM venues_raw p WHERE p.venue_id = e.venue_id) FROM events_raw e
    UNION ALL
    SELECT 'members_raw.group_id->groups_raw', m.group_id,
           EXISTS (SELECT 1 FROM groups_raw p WHERE p.group_id = m.group_id) FROM members_raw m
    UNION ALL
    SELECT 'groups_topics_raw.group_id->groups_raw', l.group_id,
           EXISTS (SELECT 1 FROM groups_raw p WHERE p.group_id = l.group_id)
    FROM groups_topics_raw l
    UNION ALL
    SELECT 'groups_topics_raw.topic_id->topics_raw', l.topic_id,
           EXISTS (SELECT 1 FROM topics_raw p WHERE p.topic_id = l.topic_id)
    FROM groups_topics_raw l
    UNION ALL
    SELECT 'members_topics_raw.topic_id->topics_raw', l.topic_id,
           EXISTS (SELECT 1 FROM topics_raw p WHERE p.topic_id = l.topic_id)
    FROM members_topics_raw l
)
SELECT relationship,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT ref) FILTER (WHERE ref IS NOT NULL AND NOT found) AS BIGINT)
           AS orphan_ids
FROM rel GROUP BY relationship
