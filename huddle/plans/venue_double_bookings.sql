-- Overlapping events of a venue, by comparing all its events with each other.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST, maybe_rsvp_count DESC NULLS LAST,
                                 venue_id NULLS LAST, event_time NULLS LAST, duration NULLS LAST, event_status NULLS LAST) AS rn
    FROM events_raw WHERE event_id IS NOT NULL
), e AS (
    SELECT event_id, venue_id, event_time, duration, event_status FROM r WHERE rn = 1
    UNION ALL
    SELECT event_id, venue_id, event_time, duration, event_status FROM past_events_raw
    WHERE event_id NOT IN (SELECT event_id FROM r)
), t AS (
    SELECT event_id, venue_id, epoch_us(event_time) AS b, epoch_us(event_time) + duration * 1000000 AS e FROM e
    WHERE venue_id IS NOT NULL AND event_time IS NOT NULL AND duration > 0
      AND coalesce(lower(trim(event_status, ' ')) <> 'cancelled', true)
)
SELECT x.venue_id, x.event_id AS event_a, y.event_id AS event_b,
       CAST(floor((least(x.e, y.e) - greatest(x.b, y.b)) / 1000000) AS BIGINT) AS overlap_seconds
FROM t AS x JOIN t AS y ON x.venue_id = y.venue_id AND x.event_id < y.event_id AND x.b < y.e AND y.b < x.e
