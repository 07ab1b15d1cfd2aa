-- Events, venues and the busiest venue's share per venue city.
WITH p AS (
    SELECT DISTINCT event_id, venue_id FROM events_raw
    WHERE event_id IS NOT NULL AND venue_id IS NOT NULL
), vc AS (
    SELECT DISTINCT venue_id, upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city
    FROM venues_raw WHERE venue_id IS NOT NULL
), j AS (
    SELECT p.event_id, p.venue_id, vc.city FROM p JOIN vc ON p.venue_id = vc.venue_id
    WHERE vc.city IS NOT NULL AND vc.city <> ''
), pv AS (SELECT city, venue_id, count(*) AS n FROM j GROUP BY city, venue_id)
SELECT c.city, CAST(c.events AS BIGINT) AS events, CAST(v.venues AS BIGINT) AS venues,
       CAST(v.top_n AS DOUBLE) / c.events AS top_venue_share
FROM (SELECT city, count(DISTINCT event_id) AS events FROM j GROUP BY city) c
JOIN (SELECT city, count(*) AS venues, max(n) AS top_n FROM pv GROUP BY city) v
  ON c.city = v.city
