-- Triples of positions i < j < k per key whose values grow by a factor of 3 each step.
WITH s AS (SELECT key, pos, value::HUGEINT AS value FROM seq_values WHERE value IS NOT NULL),
t AS (
  SELECT a.key, count(*) AS n
  FROM s a
  JOIN s b ON b.key = a.key AND b.pos > a.pos AND b.value = a.value * 3
  JOIN s c ON c.key = b.key AND c.pos > b.pos AND c.value = b.value * 3
  GROUP BY a.key
)
SELECT k.key, coalesce(t.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT key FROM s) k LEFT JOIN t ON t.key = k.key
