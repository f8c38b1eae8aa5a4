-- Per event day: distinct events, events over an hour late, and the largest delay in seconds.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM file_events)
SELECT CAST(event_time AS DATE) AS day,
       count(*) AS n_events,
       count(*) FILTER (WHERE (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 > 3600) AS n_late,
       max((epoch_us(arrival_time) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM e
GROUP BY 1
