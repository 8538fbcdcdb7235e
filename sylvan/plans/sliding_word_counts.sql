-- Word counts per 10-minute window starting at every multiple of 5 minutes.
WITH w AS (
  SELECT epoch_us(timestamp) AS us, unnest(CASE WHEN decode(value) = '' THEN ['']
                     WHEN rtrim(decode(value), ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(decode(value), ' '), ' ') END) AS word
  FROM broker_records WHERE topic = 'lines' AND value IS NOT NULL
), b AS (
  SELECT word, (us // 300000000) * 300000000 AS s FROM w
), both_windows AS (
  SELECT word, s AS start_us FROM b
  UNION ALL
  SELECT word, s - 300000000 FROM b
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 600000000) AS window_end,
       word, count(*)::BIGINT AS n
FROM both_windows GROUP BY ALL
