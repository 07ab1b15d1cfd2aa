-- Periods in which the state of an event stayed the same.
WITH v AS (
    SELECT event_id, updated, event_name, event_status, event_time, venue_id, fee_amount, rsvp_limit, maybe_rsvp_count,
           row_number() OVER (PARTITION BY event_id, updated ORDER BY event_name DESC NULLS LAST, event_status DESC NULLS LAST,
               event_time DESC NULLS LAST, venue_id DESC NULLS LAST, fee_amount DESC NULLS LAST, rsvp_limit DESC NULLS LAST,
               maybe_rsvp_count DESC NULLS LAST) AS place
    FROM events_raw WHERE event_id IS NOT NULL AND updated IS NOT NULL
), s AS (
    SELECT *, row(event_name, event_status, event_time, venue_id, fee_amount, rsvp_limit, maybe_rsvp_count) AS state
    FROM v WHERE place = 1
), m AS (
    SELECT *, lag(updated) OVER w IS NULL OR lag(state) OVER w IS DISTINCT FROM state AS starts
    FROM s WINDOW w AS (PARTITION BY event_id ORDER BY updated)
)
SELECT event_id, updated AS valid_from, lead(updated) OVER (PARTITION BY event_id ORDER BY updated) AS valid_to,
       event_name, event_status, event_time, venue_id, fee_amount, rsvp_limit, maybe_rsvp_count
FROM m WHERE starts
