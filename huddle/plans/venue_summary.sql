-- Events held, rating and RSVPs of each venue, over every pair of a venue row and an event row.
SELECT v.venue_id, coalesce(v.venue_name, 'Establecimiento Privado/Virtual') AS venue_name, v.city AS city_name, v.state AS state_code,
       count(e.event_id) AS total_events_held,
       CAST(round(CAST(sum(v.rating) AS DECIMAL(38, 2)) * 1000 / count(v.rating) / 1000, 2) AS DECIMAL(3, 2)) AS avg_venue_rating,
       CAST(coalesce(sum(e.maybe_rsvp_count), 0) AS BIGINT) AS total_rsvps_hosted
FROM venues_raw AS v LEFT JOIN events_raw AS e ON v.venue_id = e.venue_id
WHERE v.venue_id IS NOT NULL
GROUP BY v.venue_id, v.venue_name, v.city, v.state
