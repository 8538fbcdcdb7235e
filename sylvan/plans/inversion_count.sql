-- Pairs of positions in the wrong order per key, with count and extremes of the values.
WITH s AS (SELECT key, pos, value FROM seq_values WHERE value IS NOT NULL),
inv AS (
  SELECT a.key, count(*) AS n FROM s a
  JOIN s b ON a.key = b.key AND a.pos < b.pos AND a.value > b.value
  GROUP BY a.key
), st AS (
  SELECT key, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value
  FROM s GROUP BY key
)
SELECT st.key, st.n_values::BIGINT AS n_values, coalesce(inv.n, 0)::BIGINT AS inversions,
       st.min_value, st.max_value
FROM st LEFT JOIN inv ON inv.key = st.key
