-- First failed check of every decoded picture row (null when usable).
SELECT picture_id, reason IS NULL AS valid, reason
FROM (
  SELECT picture_id,
         CASE WHEN image IS NULL THEN 'null_image'
              WHEN coalesce(image.height, 0) < 1 OR coalesce(image.width, 0) < 1 THEN 'undecodable'
              WHEN coalesce(image.nChannels, 0) NOT IN (1, 3, 4) THEN 'bad_channels'
              WHEN image.data IS NULL
                   OR octet_length(image.data) <> CAST(image.height AS BIGINT) * image.width * image.nChannels
                THEN 'bad_length'
         END AS reason
  FROM pictures
) t
