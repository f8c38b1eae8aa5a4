-- Latest ingested version of each file origin, with version and content counts.
WITH p AS (
  SELECT image.origin AS origin, picture_id, ingested_at,
         struct_pack(h := image.height, w := image.width, c := image.nChannels, d := image.data) AS content
  FROM pictures WHERE image IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY ingested_at DESC, picture_id DESC) AS rn FROM p
)
SELECT r.origin, r.picture_id, r.ingested_at, g.n_versions, g.n_distinct_contents
FROM ranked r
JOIN (SELECT origin, count(*) AS n_versions, count(DISTINCT content) AS n_distinct_contents
      FROM p GROUP BY origin) g USING (origin)
WHERE r.rn = 1
