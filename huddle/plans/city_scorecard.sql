-- Distinct groups, members, venues and events per city; names shared by several
-- cities go to the nearest one.
WITH c AS (
    SELECT DISTINCT upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS name, city_id, latitude, longitude
    FROM cities_raw WHERE city_id IS NOT NULL
), one AS (
    SELECT name, min(city_id) AS city_id FROM c WHERE name <> '' GROUP BY name HAVING count(DISTINCT city_id) = 1
), placed AS (
    SELECT 'members' AS source, member_id AS id, upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS name, lat, lon FROM members_raw
    UNION SELECT 'venues', venue_id, upper(regexp_replace(city, '^\s+|\s+$', '', 'g')), lat, lon FROM venues_raw
), near AS (
    SELECT p.source, p.id, p.name, p.lat, p.lon, arg_min(c.city_id, (2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(c.latitude - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.latitude))
               * pow(sin(radians(c.longitude - p.lon) / 2), 2)))), c.city_id)) AS city_id
    FROM placed AS p JOIN c ON p.name = c.name
    WHERE isfinite(p.lat) AND isfinite(p.lon) AND isfinite(c.latitude) AND isfinite(c.longitude)
    GROUP BY ALL
), linked AS (
    SELECT p.source, p.id, coalesce(o.city_id, n.city_id) AS city_id
    FROM placed AS p LEFT JOIN one AS o ON p.name = o.name
    LEFT JOIN near AS n ON n.source = p.source AND n.id IS NOT DISTINCT FROM p.id AND n.name = p.name AND n.lat = p.lat AND n.lon = p.lon
    UNION ALL
    SELECT 'groups', group_id, CASE WHEN city_id IN (SELECT city_id FROM c) THEN city_id END FROM groups_raw
), ids AS (
    SELECT city_id, source, CAST(id AS VARCHAR) AS id FROM linked WHERE id IS NOT NULL
    UNION SELECT l.city_id, 'events', e.event_id FROM linked AS l JOIN events_raw AS e ON l.source = 'venues' AND l.id = e.venue_id
    WHERE e.event_id IS NOT NULL
), k AS (SELECT city_id FROM cities_raw UNION SELECT NULL)
SELECT k.city_id, count(*) FILTER (WHERE source = 'groups') AS groups, count(*) FILTER (WHERE source = 'members') AS members,
       count(*) FILTER (WHERE source = 'venues') AS venues, count(*) FILTER (WHERE source = 'events') AS events
FROM k LEFT JOIN ids ON k.city_id IS NOT DISTINCT FROM ids.city_id GROUP BY k.city_id
