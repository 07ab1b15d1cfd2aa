-- Paid events, potential revenue and mean fee per group, from each event's newest row.
WITH r AS (
    SELECT event_id, maybe_rsvp_count, group_id, fee_amount,
           row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST,
                              maybe_rsvp_count DESC NULLS LAST, group_id ASC NULLS LAST,
                              fee_amount ASC NULLS LAST) AS rn
    FROM events_raw WHERE event_id IS NOT NULL
), p AS (SELECT * FROM r WHERE rn = 1 AND group_id IS NOT NULL AND fee_amount > 0),
a AS (
    SELECT group_id, count(*) AS n,
           sum(CAST(coalesce(maybe_rsvp_count, 0) AS DECIMAL(20,0)) * fee_amount) AS revenue,
           CAST(sum(fee_amount) * 100 AS BIGINT) AS cents
    FROM p GROUP BY group_id
)
SELECT group_id, CAST(n AS BIGINT) AS paid_events,
       CAST(revenue AS DECIMAL(20,2)) AS potential_revenue,
       CAST(CAST((2 * cents + n) // (2 * n) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS avg_fee
FROM a
