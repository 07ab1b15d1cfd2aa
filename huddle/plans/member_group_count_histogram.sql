-- How many members belong to how many distinct groups.
WITH p AS (
    SELECT member_id, count(DISTINCT group_id) AS n_groups FROM members_raw
    WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT CAST(n_groups AS BIGINT) AS n_groups, CAST(count(*) AS BIGINT) AS members
FROM p GROUP BY n_groups
