-- Newest row per event (latest update, then most maybe-RSVPs, then status)
-- and the number of distinct full rows received for it.
WITH e AS (SELECT * FROM events_raw WHERE event_id IS NOT NULL),
v AS (SELECT event_id, count(*) AS versions FROM (SELECT DISTINCT * FROM e) GROUP BY event_id),
r AS (
    SELECT event_id, updated, maybe_rsvp_count, event_status,
           row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST,
                              maybe_rsvp_count DESC NULLS LAST, event_status ASC NULLS LAST) AS rn
    FROM e
)
SELECT r.event_id, r.updated, r.maybe_rsvp_count, r.event_status,
       CAST(v.versions AS BIGINT) AS versions
FROM r JOIN v ON r.event_id = v.event_id WHERE rn = 1
