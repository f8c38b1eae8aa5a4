-- Distinct events and paths per hour of event time and action.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM file_events)
SELECT date_trunc('hour', event_time) AS window_start, action,
       count(*) AS n_events, count(DISTINCT path) AS n_paths
FROM e
GROUP BY 1, 2
