-- Distinct words of the text records of topic 'lines'.
WITH w AS (
  SELECT unnest(CASE WHEN decode(value) = '' THEN ['']
                     WHEN rtrim(decode(value), ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(decode(value), ' '), ' ') END) AS word
  FROM broker_records WHERE topic = 'lines' AND value IS NOT NULL
)
SELECT count(DISTINCT word)::BIGINT AS vocabulary_size FROM w
