-- Groups, combined size and categories per organizer.
WITH r AS (
    SELECT * FROM groups_raw WHERE organizer_member_id IS NOT NULL AND group_id IS NOT NULL
), sizes AS (
    SELECT group_id, max(members) AS size FROM groups_raw WHERE group_id IS NOT NULL
    GROUP BY group_id
), og AS (SELECT DISTINCT organizer_member_id, group_id FROM r)
SELECT og.organizer_member_id,
       CAST(count(*) AS BIGINT) AS groups,
       CAST(sum(coalesce(s.size, 0)) AS BIGINT) AS total_members,
       CAST((SELECT count(DISTINCT category_id) FROM r
             WHERE r.organizer_member_id = og.organizer_member_id) AS BIGINT) AS categories
FROM og LEFT JOIN sizes s ON og.group_id = s.group_id
GROUP BY og.organizer_member_id
