-- Words that make up at least a thousandth of all word occurrences.
WITH words AS (
    SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM text_lines
)
SELECT word, count(*) AS est_n FROM words GROUP BY word
HAVING count(*) >= 0.001 * (SELECT count(*) FROM words)
