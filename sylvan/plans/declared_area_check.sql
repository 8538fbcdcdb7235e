-- Status of every feature line: 'malformed' when the polygon text does not
-- parse, 'no_area' when the declared area is not a number, 'mismatch' when
-- it differs from the measured area by more than 1 %, else 'ok'.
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
), a AS (
  SELECT source_file, line_no, declared, ring_idx, nt // 2 AS n, ys[1] AS lat0,
         abs(list_sum(list_transform(range(1, nt // 2 + 1),
             lambda i: (xs[i] - xs[1]) * (ys[i % (nt // 2) + 1] - ys[1]) - (xs[i % (nt // 2) + 1] - xs[1]) * (ys[i] - ys[1])))) / 2 AS ring_area
  FROM pts
), poly AS (
  SELECT source_file, line_no, any_value(declared) AS declared,
         count(*)::INTEGER AS n_rings, sum(n)::BIGINT AS n_points,
         sum(CASE WHEN ring_idx = 1 THEN ring_area ELSE -ring_area END) AS area_deg2,
         max(CASE WHEN ring_idx = 1 THEN lat0 END) AS lat
  FROM a GROUP BY source_file, line_no
)
, measured AS (
  SELECT source_file, line_no,
         area_deg2 * pow(6378137.0 * pi() / 180.0, 2) * (1 - 0.00669437999014) * cos(radians(lat))
           / pow(1 - 0.00669437999014 * pow(sin(radians(lat)), 2), 2) AS area_m2
  FROM poly
)
SELECT f.source_file, f.line_no,
       CASE WHEN m.area_m2 IS NULL THEN 'malformed'
            WHEN TRY_CAST(f.declared AS DOUBLE) IS NULL THEN 'no_area'
            WHEN abs(TRY_CAST(f.declared AS DOUBLE) - m.area_m2) > 0.01 * m.area_m2 THEN 'mismatch'
            ELSE 'ok' END AS status,
       TRY_CAST(f.declared AS DOUBLE) AS declared_m2, m.area_m2 AS measured_m2
FROM f LEFT JOIN measured m USING (source_file, line_no)
