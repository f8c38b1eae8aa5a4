-- Current state of each path from its last event (event time, then event id).
WITH e AS (SELECT DISTINCT ON (event_id) * FROM file_events),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS n_events
  FROM e
)
SELECT path, action, picture_id, event_time, n_events, action <> 'deleted' AS "exists"
FROM ranked WHERE rn = 1
