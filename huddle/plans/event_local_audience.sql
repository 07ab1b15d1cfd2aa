-- Members within 25 km of each upcoming event, by comparing every member's places
-- with every venue's.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST, maybe_rsvp_count DESC NULLS LAST,
                                 event_status NULLS LAST, venue_id NULLS LAST, group_id NULLS LAST) AS rn
    FROM events_raw WHERE event_id IS NOT NULL
), site AS (
    SELECT DISTINCT venue_id, lat, lon FROM venues_raw WHERE isfinite(lat) AND isfinite(lon)
), home AS (
    SELECT DISTINCT member_id, lat, lon FROM members_raw WHERE member_id IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), upcoming AS (
    SELECT event_id, venue_id, group_id FROM r
    WHERE rn = 1 AND lower(trim(event_status, ' ')) = 'upcoming' AND venue_id IN (SELECT venue_id FROM site)
), near AS (
    SELECT DISTINCT s.venue_id, h.member_id FROM site AS s, home AS h
    WHERE s.venue_id IN (SELECT venue_id FROM upcoming)
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(h.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lon - s.lon) / 2), 2)))) <= 25
), likes AS (
    SELECT DISTINCT g.group_id, m.member_id FROM groups_topics_raw AS g JOIN members_topics_raw AS m USING (topic_id)
    WHERE g.group_id IN (SELECT group_id FROM upcoming)
), joined AS (SELECT DISTINCT group_id, member_id FROM members_raw)
SELECT u.event_id, count(n.member_id) AS nearby_members, count(l.member_id) AS interested_members,
       count(l.member_id) FILTER (WHERE j.member_id IS NULL) AS new_members
FROM upcoming AS u LEFT JOIN near AS n ON u.venue_id = n.venue_id
LEFT JOIN likes AS l ON l.group_id = u.group_id AND l.member_id = n.member_id
LEFT JOIN joined AS j ON j.group_id = u.group_id AND j.member_id = n.member_id
GROUP BY u.event_id
