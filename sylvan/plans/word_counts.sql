-- Occurrences of every word of the corpus (single-space split, trailing
-- spaces removed, an empty line is one empty word).
WITH w AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word
