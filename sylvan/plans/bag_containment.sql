-- Whether each key's supply holds every demanded item at least as often.
WITH need AS (
  SELECT key, item, count(*) AS c FROM word_bags
  WHERE side = 'demand' AND item IS NOT NULL GROUP BY key, item
), have AS (
  SELECT key, item, count(*) AS c FROM word_bags
  WHERE side = 'supply' AND item IS NOT NULL GROUP BY key, item
), short AS (
  SELECT DISTINCT need.key FROM need
  LEFT JOIN have ON have.key = need.key AND have.item = need.item
  WHERE need.c > coalesce(have.c, 0)
)
SELECT k.key, short.key IS NULL AS covered
FROM (SELECT DISTINCT key FROM word_bags) k LEFT JOIN short ON short.key = k.key
