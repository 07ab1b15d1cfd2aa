-- Events and raw rows per case-insensitive status.
SELECT lower(trim(event_status, ' ')) AS status,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events,
       CAST(count(*) AS BIGINT) AS event_rows
FROM events_raw GROUP BY 1
