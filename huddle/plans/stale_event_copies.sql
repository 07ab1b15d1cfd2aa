-- Events whose copied group name equals none of the group's stored names.
SELECT DISTINCT e.event_id, e.group_id, e.group_name AS copied_name
FROM events_raw e
WHERE e.event_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM groups_raw g WHERE g.group_id = e.group_id)
  AND NOT EXISTS (SELECT 1 FROM groups_raw g
                  WHERE g.group_id = e.group_id AND g.group_name = e.group_name)
