-- Referenced ids that name no row, per referring column.
SELECT 'pictures.album_id' AS source, album_id AS ref_value, count(*) AS n_rows
FROM pictures WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums)
GROUP BY album_id
UNION ALL
SELECT 'pair_labels.left_id', left_id, count(*)
FROM pair_labels WHERE left_id NOT IN (SELECT picture_id FROM pictures)
GROUP BY left_id
UNION ALL
SELECT 'pair_labels.right_id', right_id, count(*)
FROM pair_labels WHERE right_id NOT IN (SELECT picture_id FROM pictures)
GROUP BY right_id
UNION ALL
SELECT 'file_events.picture_id', picture_id, count(*)
FROM file_events WHERE picture_id IS NOT NULL AND picture_id NOT IN (SELECT picture_id FROM pictures)
GROUP BY picture_id
