-- Members by the month of their first membership, and those still seen later.
WITH m AS (
    SELECT member_id, CAST(min(joined) AS DATE) AS first, CAST(max(visited) AS DATE) AS last
    FROM members_raw WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS members, count(*) FILTER (WHERE last - first >= 30) AS kept_30,
       count(*) FILTER (WHERE last - first >= 90) AS kept_90, count(*) FILTER (WHERE last - first >= 365) AS kept_365
FROM m WHERE first IS NOT NULL GROUP BY ALL
