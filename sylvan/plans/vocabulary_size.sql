-- Number of distinct words of the corpus.
WITH w AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
SELECT count(DISTINCT word)::BIGINT AS vocabulary_size FROM w
