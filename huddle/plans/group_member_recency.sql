-- Per group: memberships (latest row per member), active ones, mean days to last visit.
WITH r AS (
    SELECT member_id, group_id, joined, visited, member_status,
           row_number() OVER (PARTITION BY member_id, group_id ORDER BY joined DESC NULLS FIRST,
                              visited ASC NULLS LAST, member_status ASC NULLS LAST) AS rn
    FROM members_raw WHERE member_id IS NOT NULL AND group_id IS NOT NULL
)
SELECT group_id, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE member_status = 'active') AS BIGINT) AS active_members,
       avg(CAST(date_diff('day', CAST(joined AS DATE), CAST(visited AS DATE)) AS DOUBLE))
           AS avg_days_to_visit
FROM r WHERE rn = 1 GROUP BY group_id
