-- The twenty most frequent words, ties by word.
WITH w AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
), c AS (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 20
