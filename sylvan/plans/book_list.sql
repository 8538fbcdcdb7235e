-- One row for each book of the good lines, with its most frequent category.
WITH pieces AS (
  SELECT value, string_split(value, ',') AS p FROM catalog_lines
), good AS (
  SELECT trim(p[1], ' ') AS author, trim(p[2], ' ') AS name,
         translate(trim(p[3], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS category
  FROM pieces WHERE len(p) >= 3 AND NOT contains(value, '"') AND trim(p[1], ' ') <> '' AND trim(p[2], ' ') <> ''
), counted AS (
  SELECT author, name, category, count(*) AS n FROM good GROUP BY ALL
)
SELECT author, name, first(category ORDER BY n DESC, category) FILTER (WHERE category <> '') AS category,
       sum(n)::BIGINT AS n_lines
FROM counted GROUP BY author, name
