-- Sizes and channel layouts of each album's valid pictures.
WITH p AS (
  SELECT album_id, image.height AS h, image.width AS w, image.nChannels AS c,
         image IS NOT NULL AND coalesce(image.height, 0) >= 1 AND coalesce(image.width, 0) >= 1
           AND coalesce(image.nChannels, 0) IN (1, 3, 4) AND image.data IS NOT NULL
           AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels AS ok
  FROM pictures
)
SELECT album_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE ok) AS n_valid,
       count(*) FILTER (WHERE ok AND c = 1) AS n_grey,
       count(*) FILTER (WHERE ok AND c = 4) AS n_alpha,
       min(least(h, w)) FILTER (WHERE ok) AS min_side,
       max(greatest(h, w)) FILTER (WHERE ok) AS max_side,
       count(*) FILTER (WHERE ok AND (h > 512 OR w > 512)) AS n_over_512,
       coalesce(sum(CAST(h AS BIGINT) * w) FILTER (WHERE ok), 0) AS pixels
FROM p
GROUP BY album_id
