-- Every occurrence of the word 'tam' between ASCII word boundaries, with
-- 0-based start and exclusive end in characters.
WITH c AS (
  SELECT line_id, value, length(value) AS n FROM text_lines WHERE value LIKE '%tam%'
), p AS (
  SELECT line_id, value, n, unnest(range(1, n + 1)) AS i FROM c
), m AS (
  SELECT line_id, i - 1 AS start FROM p
  WHERE substring(value, i, 3) = 'tam'
    AND (i = 1 OR NOT regexp_full_match(substring(value, i - 1, 1), '[A-Za-z0-9_]'))
    AND (i + 3 > n OR NOT regexp_full_match(substring(value, i + 3, 1), '[A-Za-z0-9_]'))
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY start))::INTEGER AS match_no,
       start::INTEGER AS start, (start + 3)::INTEGER AS "end"
FROM m
