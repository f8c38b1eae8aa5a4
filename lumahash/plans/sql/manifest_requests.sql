-- Requested paths per manifest, first line, line count and whether a listed file has that path.
WITH lines AS (
  SELECT DISTINCT ON (manifest_id, line_no) manifest_id, line_no,
         regexp_replace(entry, '^\s+|\s+$', '', 'g') AS t
  FROM manifests
), req AS (
  SELECT manifest_id, line_no, nfc_normalize(regexp_replace(t, '^file:(//)?', '')) AS path
  FROM lines WHERE t IS NOT NULL AND length(t) > 0 AND NOT starts_with(t, '#')
), files AS (
  SELECT DISTINCT nfc_normalize(regexp_replace(path, '^file:(//)?', '')) AS bare FROM image_files
)
SELECT manifest_id, path, min(line_no) AS first_line, count(*) AS n_lines,
       bool_or(files.bare IS NOT NULL) AS found
FROM req LEFT JOIN files ON files.bare = req.path
GROUP BY manifest_id, path
