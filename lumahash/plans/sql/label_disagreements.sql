-- Unordered pairs labelled both same and different (null labels ignored).
SELECT least(left_id, right_id) AS a_id, greatest(left_id, right_id) AS b_id,
       count(*) FILTER (WHERE same = 1) AS n_same,
       count(*) FILTER (WHERE same = 0) AS n_different,
       count(DISTINCT labeller) AS n_labellers
FROM pair_labels
WHERE same IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE same = 1) > 0 AND count(*) FILTER (WHERE same = 0) > 0
