-- Average groups per member by the length band of the longest trimmed bio.
WITH p AS (
    SELECT member_id,
           max(coalesce(length(trim(bio, ' ')), 0)) AS bio_chars,
           count(DISTINCT group_id) AS groups
    FROM members_raw WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT CASE WHEN bio_chars = 0 THEN '0' WHEN bio_chars <= 49 THEN '1-49'
            WHEN bio_chars <= 199 THEN '50-199' WHEN bio_chars <= 999 THEN '200-999'
            ELSE '1000+' END AS band,
       CAST(count(*) AS BIGINT) AS members,
       avg(CAST(groups AS DOUBLE)) AS avg_groups,
       avg(CASE WHEN groups >= 2 THEN 1.0 ELSE 0.0 END) AS share_multi_group
FROM p GROUP BY 1
