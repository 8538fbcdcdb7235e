-- Polygon texts found on two or more feature lines, with their first line.
WITH p AS (
  SELECT source_file, line_no,
         replace(regexp_extract(regexp_replace(line, '^[ \t]+', ''), '^"(?:[^"]|"")*" "((?:[^"]|"")*)"', 1), '""', '"') AS polygon
  FROM canopy_lines
)
SELECT polygon, count(*)::BIGINT AS n_lines,
       arg_min(source_file, (source_file, line_no)) AS first_file,
       min((source_file, line_no))[2] AS first_line
FROM p GROUP BY polygon HAVING count(*) >= 2
