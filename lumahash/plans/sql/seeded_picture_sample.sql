-- The 500 pictures with the smallest md5 of '7:' || picture_id, ties by id.
SELECT picture_id, image.origin AS origin
FROM pictures
ORDER BY md5('7:' || CAST(picture_id AS VARCHAR)), picture_id
LIMIT 500
