-- First failed consistency check of each distinct event (null when trusted).
WITH e AS (SELECT DISTINCT ON (event_id) * FROM file_events),
r AS (
  SELECT event_id,
         CASE WHEN action IS NULL OR action NOT IN ('created', 'modified', 'deleted') THEN 'unknown_action'
              WHEN action IN ('created', 'modified') AND picture_id IS NULL THEN 'missing_picture'
              WHEN action = 'deleted' AND picture_id IS NOT NULL THEN 'unexpected_picture'
              WHEN arrival_time < event_time THEN 'arrived_early'
         END AS reason
  FROM e
)
SELECT event_id, reason IS NULL AS valid, reason FROM r
