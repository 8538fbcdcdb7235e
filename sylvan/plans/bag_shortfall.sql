-- Demanded items the supply lacks, with the number of missing copies.
WITH need AS (
  SELECT key, item, count(*) AS c FROM word_bags
  WHERE side = 'demand' AND item IS NOT NULL GROUP BY key, item
), have AS (
  SELECT key, item, count(*) AS c FROM word_bags
  WHERE side = 'supply' AND item IS NOT NULL GROUP BY key, item
)
SELECT need.key, need.item, (need.c - coalesce(have.c, 0))::BIGINT AS missing
FROM need LEFT JOIN have ON have.key = need.key AND have.item = need.item
WHERE need.c > coalesce(have.c, 0)
