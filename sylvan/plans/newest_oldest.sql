-- The twenty first rows by insertion stamp text in each direction (nulls
-- first ascending, last descending) with the 24-month flag of recent_flags.
WITH p AS (
  SELECT InsDt, CASE WHEN regexp_full_match(InsDt, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(InsDt, '%Y%m%d %H:%M:%S') END AS ts
  FROM security_raw
), f AS (
  SELECT InsDt, coalesce(CASE
      WHEN ts IS NULL THEN NULL
      WHEN day(ts) = day(last_day(ts)) THEN ((2026 - year(ts)) * 12 + (3 - month(ts)))::DOUBLE
      ELSE (2026 - year(ts)) * 12 + (3 - month(ts))
           + ((31 - day(ts)) - (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) / 86400.0) / 31.0
    END <= 24, false) AS IsNew
  FROM p
), o AS (
  SELECT 'oldest' AS "end", (row_number() OVER (ORDER BY InsDt ASC NULLS FIRST))::INTEGER AS rank, InsDt, IsNew FROM f
), n AS (
  SELECT 'newest' AS "end", (row_number() OVER (ORDER BY InsDt DESC NULLS LAST))::INTEGER AS rank, InsDt, IsNew FROM f
)
SELECT * FROM o WHERE rank <= 20
UNION ALL
SELECT * FROM n WHERE rank <= 20
