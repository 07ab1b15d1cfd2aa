-- Member cities ranked by distinct members, with memberships and groups.
WITH m AS (
    SELECT upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city, member_id, group_id
    FROM members_raw WHERE member_id IS NOT NULL
), c AS (
    SELECT city,
           CAST(count(DISTINCT member_id) AS BIGINT) AS members,
           CAST(count(DISTINCT CASE WHEN group_id IS NOT NULL
                THEN CAST(member_id AS VARCHAR) || '|' || CAST(group_id AS VARCHAR) END) AS BIGINT)
               AS memberships,
           CAST(count(DISTINCT group_id) AS BIGINT) AS groups
    FROM m WHERE city IS NOT NULL AND city <> '' GROUP BY city
)
SELECT city, members, memberships, groups,
       CAST(rank() OVER (ORDER BY members DESC) AS INTEGER) AS activity_rank
FROM c
