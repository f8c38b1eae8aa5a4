-- Files a directory scan returns for the name glob '*.png' (case-sensitive).
SELECT path, length, modificationTime
FROM image_files
WHERE length > 0
  AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
  AND regexp_matches(regexp_extract(path, '[^/]*$'), '^.*\.png$')
