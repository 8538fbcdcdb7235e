-- Geometry of every feature line whose polygon text parses: the declared
-- area text and the rings of [longitude, latitude] points as written.
WITH l AS (
  SELECT source_file, line_no, regexp_replace(line, '^[ \t]+', '') AS l FROM canopy_lines
), f AS (
  SELECT source_file, line_no,
         replace(regexp_extract(l, '^"((?:[^"]|"")*)"', 1), '""', '"') AS declared,
         replace(regexp_extract(l, '^"(?:[^"]|"")*" "((?:[^"]|"")*)"', 1), '""', '"') AS poly
  FROM l
), r AS (
  SELECT source_file, line_no, declared, regexp_extract_all(poly, '\(([^()]*)\)', 1) AS rings FROM f
), t AS (
  SELECT source_file, line_no, declared, generate_subscripts(rings, 1) AS ring_idx,
         string_split_regex(trim(unnest(rings)), '\s+') AS toks
  FROM r
), v AS (
  SELECT *, len(toks) AS nt,
         list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numeric
  FROM t
), good AS (
  SELECT source_file, line_no FROM v GROUP BY source_file, line_no
  HAVING bool_and(numeric AND nt % 2 = 0 AND nt >= 6)
), pts AS (
  SELECT v.*, list_transform(range(0, nt // 2), lambda i: toks[2 * i + 1]::DOUBLE) AS xs,
              list_transform(range(0, nt // 2), lambda i: toks[2 * i + 2]::DOUBLE) AS ys
  FROM v JOIN good USING (source_file, line_no)
)
SELECT source_file, line_no, any_value(declared) AS declared,
       list(list_transform(range(1, len(xs) + 1), lambda i: [xs[i], ys[i]]) ORDER BY ring_idx) AS geom
FROM pts GROUP BY source_file, line_no
