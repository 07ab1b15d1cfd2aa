-- Map squares at three zoom levels with their venues, events, RSVPs and rating.
WITH p AS (
    SELECT venue_id, lat, lon, row_number() OVER (PARTITION BY venue_id ORDER BY lat, lon) AS rn FROM venues_raw
    WHERE venue_id IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), s AS (SELECT venue_id, CAST(max(rating) AS DOUBLE) AS rating FROM venues_raw GROUP BY venue_id),
r AS (
    SELECT venue_id, maybe_rsvp_count, row_number() OVER (
        PARTITION BY event_id ORDER BY updated DESC NULLS LAST, maybe_rsvp_count DESC NULLS LAST, venue_id NULLS LAST) AS rn
    FROM events_raw WHERE event_id IS NOT NULL
), h AS (SELECT venue_id, count(*) AS events, sum(coalesce(maybe_rsvp_count, 0)) AS rsvps FROM r WHERE rn = 1 GROUP BY venue_id)
SELECT CAST(z.zoom AS INTEGER) AS zoom, CAST(floor(lat * z.zoom) AS BIGINT) AS cell_lat, CAST(floor(lon * z.zoom) AS BIGINT) AS cell_lon,
       count(*) AS venues, CAST(coalesce(sum(events), 0) AS BIGINT) AS events, CAST(coalesce(sum(rsvps), 0) AS BIGINT) AS rsvps,
       avg(rating) AS avg_rating
FROM p JOIN s USING (venue_id) LEFT JOIN h USING (venue_id), (VALUES (1), (10), (100)) AS z(zoom)
WHERE rn = 1 GROUP BY ALL
