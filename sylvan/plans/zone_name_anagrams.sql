-- Pairs of substrings (by position) of each zone name made of the same characters.
WITH z AS (SELECT DISTINCT sa2_main16, sa2_name16 FROM area_cells),
s AS (SELECT sa2_main16, sa2_name16, unnest(range(1, length(sa2_name16) + 1)) AS i FROM z),
t AS (SELECT sa2_main16, sa2_name16, i, unnest(range(1, length(sa2_name16) - i + 2)) AS l FROM s),
g AS (
  SELECT sa2_main16, l, list_sort(string_split(substring(sa2_name16, i, l), '')) AS sig, count(*) AS c
  FROM t GROUP BY ALL
), pairs AS (SELECT sa2_main16, sum(c * (c - 1) // 2) AS n FROM g GROUP BY sa2_main16)
SELECT z.sa2_main16, z.sa2_name16, coalesce(pairs.n, 0)::BIGINT AS n
FROM z LEFT JOIN pairs ON pairs.sa2_main16 = z.sa2_main16
