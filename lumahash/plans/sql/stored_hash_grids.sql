-- Each stored hash as hash_size rows of hash_size bits (null when it does not fit).
WITH r AS (
  SELECT ref_id, hash_value, hash_size,
         regexp_replace(hash_value, '^\s+|\s+$', '', 'g') AS t,
         hash_size * hash_size AS nbits,
         (hash_size * hash_size + 3) // 4 AS ndig
  FROM reference_hashes
), b AS (
  SELECT *,
    CASE WHEN hash_value IS NULL OR hash_size IS NULL OR hash_size < 1 THEN NULL
         WHEN starts_with(t, '[') THEN
           CASE WHEN regexp_full_match(regexp_replace(t, '[\[\]\s]', '', 'g'), '[01]+')
                 AND length(regexp_replace(t, '[\[\]\s]', '', 'g')) = nbits
                THEN regexp_replace(t, '[\[\]\s]', '', 'g') END
         WHEN regexp_full_match(t, '[0-9a-fA-F]+') AND length(t) = ndig THEN
           right(array_to_string(list_transform(string_split(lower(t), ''),
                 lambda c: lpad(bin(strpos('0123456789abcdef', c) - 1), 4, '0')), ''), nbits)
    END AS bits
  FROM r
)
SELECT ref_id, hash_size,
       CASE WHEN bits IS NOT NULL THEN list_transform(range(0, hash_size), lambda rr:
            list_transform(range(0, hash_size), lambda cc: CAST(substr(bits, rr * hash_size + cc + 1, 1) AS INTEGER))) END AS grid
FROM b
