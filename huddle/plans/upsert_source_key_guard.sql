-- Source keys that would make the venue and membership upserts ambiguous.
SELECT 'AGG_VENUE_GEOMARKETING' AS mart, CAST(venue_id AS VARCHAR) AS key_text,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT venue_id, venue_name, city, state FROM venues_raw
      WHERE venue_id IS NOT NULL)
GROUP BY venue_id HAVING count(*) > 1
UNION ALL
SELECT 'FACT_MEMBERSHIP_ENGAGEMENT', 'NULL|' || CAST(m.group_id AS VARCHAR), CAST(1 AS BIGINT)
FROM (SELECT DISTINCT group_id FROM members_raw WHERE member_id IS NULL) m
WHERE m.group_id IN (SELECT group_id FROM groups_raw)
