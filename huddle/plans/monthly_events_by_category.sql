-- Events and maybe-RSVPs per month and category, from each event's newest row.
WITH r AS (
    SELECT event_id, maybe_rsvp_count, event_time, group_id,
           row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST,
                              maybe_rsvp_count DESC NULLS LAST, event_time ASC NULLS LAST,
                              group_id ASC NULLS LAST) AS rn
    FROM events_raw WHERE event_id IS NOT NULL
), c AS (
    SELECT group_id, min(category_name) AS category_name FROM groups_raw
    WHERE group_id IS NOT NULL GROUP BY group_id
)
SELECT CAST(date_trunc('month', r.event_time) AS DATE) AS month, c.category_name,
       CAST(count(DISTINCT r.event_id) AS BIGINT) AS events,
       CAST(sum(coalesce(r.maybe_rsvp_count, 0)) AS BIGINT) AS maybe_rsvps
FROM r JOIN c ON r.group_id = c.group_id
WHERE r.rn = 1 AND r.event_time IS NOT NULL
GROUP BY 1, 2
