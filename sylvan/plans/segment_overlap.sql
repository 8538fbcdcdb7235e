-- Set sizes, intersection, union and symmetric difference of every pair of segments.
WITH s AS (
  SELECT DISTINCT segment, member FROM segment_members
  WHERE segment IS NOT NULL AND member IS NOT NULL
), names AS (
  SELECT DISTINCT segment FROM segment_members WHERE segment IS NOT NULL
), sizes AS (
  SELECT names.segment, count(s.member) AS size
  FROM names LEFT JOIN s ON s.segment = names.segment GROUP BY names.segment
), inter AS (
  SELECT a.segment AS segment_a, b.segment AS segment_b, count(*) AS n
  FROM s a JOIN s b ON a.member = b.member AND a.segment < b.segment
  GROUP BY a.segment, b.segment
)
SELECT a.segment AS segment_a, b.segment AS segment_b,
       a.size::BIGINT AS size_a, b.size::BIGINT AS size_b,
       coalesce(i.n, 0)::BIGINT AS n_intersection,
       (a.size + b.size - coalesce(i.n, 0))::BIGINT AS n_union,
       (a.size + b.size - 2 * coalesce(i.n, 0))::BIGINT AS n_symmetric_difference
FROM sizes a JOIN sizes b ON a.segment < b.segment
LEFT JOIN inter i ON i.segment_a = a.segment AND i.segment_b = b.segment
