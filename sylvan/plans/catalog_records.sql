-- Catalog lines cut at commas (trailing empty pieces dropped) with at least three pieces.
WITH p AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM catalog_lines)
SELECT parts[1] AS author, parts[2] AS name, parts[3] AS category FROM p WHERE len(parts) >= 3
