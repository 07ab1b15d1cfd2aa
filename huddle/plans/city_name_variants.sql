-- Spellings, rows and sources per normalised city across three tables.
WITH u AS (
    SELECT 'members' AS source, city FROM members_raw
    UNION ALL SELECT 'groups', city FROM groups_raw
    UNION ALL SELECT 'venues', city FROM venues_raw
), n AS (
    SELECT source, city, upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS normalised FROM u
)
SELECT normalised, CAST(count(DISTINCT city) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM n WHERE normalised IS NOT NULL AND normalised <> '' GROUP BY normalised
