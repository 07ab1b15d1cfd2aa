-- Five largest groups per normalised city.
WITH s AS (
    SELECT group_id, max(members) AS size FROM groups_raw
    WHERE group_id IS NOT NULL AND members IS NOT NULL GROUP BY group_id
), c AS (
    SELECT DISTINCT group_id, upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city
    FROM groups_raw WHERE group_id IS NOT NULL
), r AS (
    SELECT c.city, c.group_id, s.size,
           row_number() OVER (PARTITION BY c.city ORDER BY s.size DESC, c.group_id) AS position
    FROM c JOIN s ON c.group_id = s.group_id WHERE c.city IS NOT NULL AND c.city <> ''
)
SELECT city, CAST(position AS INTEGER) AS position, group_id, CAST(size AS BIGINT) AS size
FROM r WHERE position <= 5
