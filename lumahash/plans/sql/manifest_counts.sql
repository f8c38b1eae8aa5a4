-- Per manifest: lines, skipped lines, distinct paths, found, missing and repeated requests.
WITH lines AS (
  SELECT DISTINCT ON (manifest_id, line_no) manifest_id, line_no,
         regexp_replace(entry, '^\s+|\s+$', '', 'g') AS t
  FROM manifests
), norm AS (
  SELECT manifest_id,
         CASE WHEN t IS NOT NULL AND length(t) > 0 AND NOT starts_with(t, '#')
              THEN nfc_normalize(regexp_replace(t, '^file:(//)?', '')) END AS path
  FROM lines
), files AS (
  SELECT DISTINCT nfc_normalize(regexp_replace(path, '^file:(//)?', '')) AS bare FROM image_files
), per_path AS (
  SELECT manifest_id, count(*) AS n_paths, count(files.bare) AS n_found
  FROM (SELECT DISTINCT manifest_id, path FROM norm WHERE path IS NOT NULL) d
  LEFT JOIN files ON files.bare = d.path
  GROUP BY manifest_id
), per_line AS (
  SELECT manifest_id, count(*) AS n_lines, count(*) FILTER (WHERE path IS NULL) AS n_skipped
  FROM norm GROUP BY manifest_id
)
SELECT l.manifest_id, n_lines, n_skipped, coalesce(n_paths, 0) AS n_paths, coalesce(n_found, 0) AS n_found,
       coalesce(n_paths, 0) - coalesce(n_found, 0) AS n_missing,
       n_lines - n_skipped - coalesce(n_paths, 0) AS n_repeated
FROM per_line l LEFT JOIN per_path p USING (manifest_id)
