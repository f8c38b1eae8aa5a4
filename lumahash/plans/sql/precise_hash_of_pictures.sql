-- The precise 256-bit hash (k = 16, max side 512) of every pictures row,
-- computed from the raw bytes: null for rows that cannot be hashed.
WITH pics AS (
  SELECT picture_id, image.height AS h, image.width AS w, image.nChannels AS c, hex(image.data) AS hx,
         image IS NOT NULL AND coalesce(image.height, 0) >= 1 AND coalesce(image.width, 0) >= 1
           AND coalesce(image.nChannels, 0) IN (1, 3, 4) AND image.data IS NOT NULL
           AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels AS ok
  FROM pictures
), valid AS (
  SELECT picture_id, h, w, c, hx,
         CASE WHEN greatest(h, w) <= 512 THEN h WHEN h >= w THEN 512
              ELSE greatest(1, (2 * h * 512 + w) // (2 * w)) END AS th,
         CASE WHEN greatest(h, w) <= 512 THEN w WHEN w > h THEN 512
              ELSE greatest(1, (2 * w * 512 + h) // (2 * h)) END AS tw
  FROM pics WHERE ok
), bytes AS (
  -- One row per byte: its index and value.
  SELECT picture_id, h, w, th, tw, c, unnest(range(0, octet_length(from_hex(hx)))) AS k,
         unnest(regexp_extract_all(hx, '..')) AS bh
  FROM valid
), rgb AS (
  -- One row per source pixel; bytes are BGR, BGRA or grey.
  SELECT picture_id, h, w, th, tw, (k // c) // w AS y, (k // c) % w AS x,
         max(CASE WHEN k % c = CASE WHEN c = 1 THEN 0 ELSE 2 END THEN v END) AS r,
         max(CASE WHEN k % c = CASE WHEN c = 1 THEN 0 ELSE 1 END THEN v END) AS g,
         max(CASE WHEN k % c = 0 THEN v END) AS b
  FROM (SELECT *, (strpos('0123456789ABCDEF', substr(bh, 1, 1)) - 1) * 16
                  + strpos('0123456789ABCDEF', substr(bh, 2, 1)) - 1 AS v FROM bytes)
  GROUP BY picture_id, h, w, th, tw, k // c
), thumb AS (
  -- Block means, rounded half up; output row y2 covers rows [y2*h div th, (y2+1)*h div th).
  SELECT picture_id, th AS h, tw AS w, ((y + 1) * th - 1) // h AS y, ((x + 1) * tw - 1) // w AS x,
         (2 * sum(r) + count(*)) // (2 * count(*)) AS r,
         (2 * sum(g) + count(*)) // (2 * count(*)) AS g,
         (2 * sum(b) + count(*)) // (2 * count(*)) AS b
  FROM rgb GROUP BY picture_id, th, tw, h, w, ((y + 1) * th - 1) // h, ((x + 1) * tw - 1) // w
), lum AS (
  SELECT picture_id, h, w, y, x, 299 * r + 587 * g + 114 * b AS l FROM thumb
), pts AS (
  SELECT picture_id, th AS h, tw AS w, i, j, (2 * i + 1) * th // 128 AS ys, (2 * j + 1) * tw // 128 AS xs,
         ((th + 63) // 64) // 2 + 1 AS rh, ((tw + 63) // 64) // 2 + 1 AS rw
  FROM valid, range(0, 64) AS ti(i), range(0, 64) AS tj(j)
), win AS (
  -- Window positions of each sample point; positions outside the image find no pixel.
  SELECT pts.picture_id, pts.i, pts.j, pts.ys + oy.dy AS y, pts.xs + ox.dx AS x
  FROM pts JOIN range(-5, 5) AS oy(dy) ON oy.dy >= -pts.rh AND oy.dy < pts.rh
           JOIN range(-5, 5) AS ox(dx) ON ox.dx >= -pts.rw AND ox.dx < pts.rw
), grid AS (
  -- Mean luminance over rows [ys - rh, ys + rh) and columns [xs - rw, xs + rw), clipped.
  SELECT win.picture_id, win.i, win.j, sum(lum.l) / (1000.0 * count(*)) AS a
  FROM win JOIN lum ON lum.picture_id = win.picture_id AND lum.y = win.y AND lum.x = win.x
  GROUP BY win.picture_id, win.i, win.j
), basis AS (
  SELECT u, n, cos(pi() * (u + 1) * (2 * n + 1) / 128) AS d FROM range(0, 16) AS tu(u), range(0, 64) AS tn(n)
), half AS (
  SELECT picture_id, basis.u, grid.j, sum(basis.d * grid.a) AS s
  FROM grid JOIN basis ON basis.n = grid.i GROUP BY picture_id, basis.u, grid.j
), coeff AS (
  SELECT picture_id, half.u, basis.u AS v, sum(half.s * basis.d) AS bv
  FROM half JOIN basis ON basis.n = half.j GROUP BY picture_id, half.u, basis.u
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY picture_id ORDER BY bv) AS rk FROM coeff
), med AS (
  SELECT picture_id, bv AS m FROM ranked WHERE rk = 128
), bits AS (
  SELECT coeff.picture_id, 255 - (16 * u + v) AS pos, CASE WHEN bv > m + 0.000001 THEN 1 ELSE 0 END AS bit
  FROM coeff JOIN med USING (picture_id)
), nibbles AS (
  SELECT picture_id, pos // 4 AS q, CAST(sum(bit * CAST(pow(2, 3 - pos % 4) AS INTEGER)) AS INTEGER) AS v
  FROM bits GROUP BY picture_id, pos // 4
), hashes AS (
  SELECT picture_id, string_agg(substr('0123456789abcdef', v + 1, 1), '' ORDER BY q) AS hash_hex
  FROM nibbles GROUP BY picture_id
)
SELECT p.picture_id, hashes.hash_hex FROM pictures p LEFT JOIN hashes USING (picture_id)
