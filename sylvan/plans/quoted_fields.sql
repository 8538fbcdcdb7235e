-- The two double-quoted, space-separated fields of every feature line.
WITH l AS (SELECT regexp_replace(line, '^[ \t]+', '') AS l FROM canopy_lines)
SELECT replace(regexp_extract(l, '^"((?:[^"]|"")*)"', 1), '""', '"') AS _c0,
       replace(regexp_extract(l, '^"(?:[^"]|"")*" "((?:[^"]|"")*)"', 1), '""', '"') AS _c1
FROM l
