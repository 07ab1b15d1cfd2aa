-- Values of the event batch, computed exactly, that would not fit the mart's
-- declared types: over-long text and rates or revenue past their precision.
WITH g AS (
    SELECT group_id, group_name, category_name, members FROM (
        SELECT group_id, group_name, category_name, members,
               row_number() OVER (PARTITION BY group_id ORDER BY group_name ASC NULLS LAST,
                   category_name ASC NULLS LAST, members ASC NULLS LAST) AS rn
        FROM groups_raw WHERE group_id IS NOT NULL) WHERE rn = 1
), v AS (
    SELECT venue_id, venue_name, venue_city, venue_state FROM (
        SELECT venue_id, venue_name, city AS venue_city, state AS venue_state,
               row_number() OVER (PARTITION BY venue_id ORDER BY venue_name ASC NULLS LAST,
                   city ASC NULLS LAST, state ASC NULLS LAST) AS rn
        FROM venues_raw WHERE venue_id IS NOT NULL) WHERE rn = 1
), j AS (
    SELECT e.event_id, e.event_name, e.event_status, g.group_name, g.category_name,
           v.venue_name, v.venue_city, v.venue_state, e.fee_amount, e.maybe_rsvp_count,
           CASE WHEN e.duration >= 0 THEN (e.duration + 30) // 60
                ELSE -((30 - e.duration) // 60) END AS duration_minutes,
           CASE WHEN e.fee_amount > 0
                THEN CAST(e.maybe_rsvp_count AS DECIMAL(38,0)) * e.fee_amount
                ELSE 0 END AS revenue,
           CASE WHEN g.members > 0 THEN
                CASE WHEN e.maybe_rsvp_count >= 0
                     THEN (20000 * CAST(e.maybe_rsvp_count AS HUGEINT) + g.members) // (2 * g.members)
                     ELSE -((20000 * CAST(-e.maybe_rsvp_count AS HUGEINT) + g.members) // (2 * g.members))
                END ELSE 0 END AS engagement_cents,
           coalesce(e.fee_amount > 0, false) AS is_premium_event,
           CASE WHEN e.rsvp_limit > 0 THEN
                CASE WHEN e.maybe_rsvp_count >= 0
                     THEN (20000 * CAST(e.maybe_rsvp_count AS HUGEINT) + e.rsvp_limit) // (2 * e.rsvp_limit)
                     ELSE -((20000 * CAST(-e.maybe_rsvp_count AS HUGEINT) + e.rsvp_limit) // (2 * e.rsvp_limit))
                END ELSE 0 END AS occupancy_cents
    FROM events_raw e JOIN g ON e.group_id = g.group_id
    LEFT JOIN v ON e.venue_id = v.venue_id
    WHERE e.event_name IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
        event_name ASC NULLS LAST, event_status ASC NULLS LAST, group_name ASC NULLS LAST,
        category_name ASC NULLS LAST, venue_name ASC NULLS LAST, venue_city ASC NULLS LAST,
        venue_state ASC NULLS LAST, fee_amount ASC NULLS LAST, maybe_rsvp_count ASC NULLS LAST,
        duration_minutes ASC NULLS LAST, revenue ASC NULLS LAST,
        engagement_cents ASC NULLS LAST, is_premium_event ASC NULLS LAST,
        occupancy_cents ASC NULLS LAST) AS rn
    FROM j
), b AS (SELECT * FROM r WHERE rn = 1)
SELECT event_id, 'event_id' AS column_name, event_id AS value FROM b WHERE length(event_id) > 50
UNION ALL SELECT event_id, 'event_name', event_name FROM b WHERE length(event_name) > 255
UNION ALL SELECT event_id, 'event_status', event_status FROM b WHERE length(event_status) > 255
UNION ALL SELECT event_id, 'group_name', group_name FROM b WHERE length(group_name) > 255
UNION ALL SELECT event_id, 'category_name', category_name FROM b WHERE length(category_name) > 255
UNION ALL SELECT event_id, 'venue_name', venue_name FROM b WHERE length(venue_name) > 255
UNION ALL SELECT event_id, 'venue_city', venue_city FROM b WHERE length(venue_city) > 150
UNION ALL SELECT event_id, 'venue_state', venue_state FROM b WHERE length(venue_state) > 255
UNION ALL SELECT event_id, 'estimated_potential_revenue', CAST(revenue AS VARCHAR)
    FROM b WHERE abs(revenue) >= 100000000
UNION ALL SELECT event_id, 'group_engagement_rate',
    CAST(CAST(CAST(engagement_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS VARCHAR)
    FROM b WHERE abs(engagement_cents) >= 100000
UNION ALL SELECT event_id, 'rsvp_occupancy_rate',
    CAST(CAST(CAST(occupancy_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS VARCHAR)
    FROM b WHERE abs(occupancy_cents) >= 100000
