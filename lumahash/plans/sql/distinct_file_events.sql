-- Each event once, with the number of delivered copies.
SELECT event_id, any_value(path) AS path, any_value(picture_id) AS picture_id, any_value(action) AS action,
       any_value(event_time) AS event_time, any_value(arrival_time) AS arrival_time,
       any_value(size_bytes) AS size_bytes, count(*) AS copies
FROM file_events
GROUP BY event_id
