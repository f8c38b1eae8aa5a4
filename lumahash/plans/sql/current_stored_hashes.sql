-- Latest parsed stored hash per (path, profile, size), ties by larger ref_id,
-- with the number of parsed rows in the group.
WITH parsed AS (
WITH r AS (
    SELECT ref_id, image_key, hash_value, profile, hash_size,
           regexp_replace(hash_value, '^\s+|\s+$', '', 'g') AS t,
           hash_size * hash_size AS nbits,
           (hash_size * hash_size + 3) // 4 AS ndig
    FROM reference_hashes
  ), p AS (
    SELECT *, starts_with(t, '[') AS is_text, regexp_replace(t, '[\[\]\s]', '', 'g') AS b FROM r
  ), e AS (
    SELECT *,
      CASE WHEN hash_value IS NULL THEN 'null_value'
           WHEN hash_size IS NULL OR hash_size < 1 THEN 'bad_size'
           WHEN is_text AND NOT regexp_full_match(b, '[01]*') THEN 'bad_bits'
           WHEN is_text AND NOT (regexp_full_match(b, '[01]+') AND length(b) = nbits) THEN 'wrong_length'
           WHEN NOT is_text AND NOT regexp_full_match(t, '[0-9a-fA-F]+') THEN 'bad_hex'
           WHEN NOT is_text AND length(t) <> ndig THEN 'wrong_length'
           WHEN NOT is_text AND ndig * 4 > nbits
                AND strpos('0123456789abcdef', lower(substr(t, 1, 1))) - 1 >= pow(2, 4 - (ndig * 4 - nbits))
             THEN 'bad_padding'
      END AS error
    FROM p
  ), bits AS (
    SELECT *,
      CASE WHEN error IS NOT NULL THEN NULL
           WHEN is_text THEN lpad(b, ndig * 4, '0')
           ELSE array_to_string(list_transform(string_split(lower(t), ''),
                  lambda c: lpad(bin(strpos('0123456789abcdef', c) - 1), 4, '0')), '')
      END AS padded
    FROM e
  )
  SELECT ref_id,
         regexp_replace(regexp_replace(image_key, '^\s+|\s+$', '', 'g'), '^file://', '') AS image_path,
         CASE WHEN padded IS NOT NULL THEN array_to_string(list_transform(range(0, ndig), lambda i:
              substr('0123456789abcdef',
                     1 + 8 * CAST(substr(padded, 4 * i + 1, 1) AS INTEGER) + 4 * CAST(substr(padded, 4 * i + 2, 1) AS INTEGER)
                       + 2 * CAST(substr(padded, 4 * i + 3, 1) AS INTEGER) + CAST(substr(padded, 4 * i + 4, 1) AS INTEGER),
                     1)), '') END AS hash_hex,
         profile, hash_size, error
  FROM bits
), ok AS (
  SELECT p.*, s.recorded_at FROM parsed p JOIN reference_hashes s USING (ref_id) WHERE p.error IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image_path, profile, hash_size ORDER BY recorded_at DESC, ref_id DESC) AS rn,
         count(*) OVER (PARTITION BY image_path, profile, hash_size) AS n_versions
  FROM ok
)
SELECT image_path, profile, hash_size, ref_id, hash_hex, recorded_at, n_versions FROM ranked WHERE rn = 1
