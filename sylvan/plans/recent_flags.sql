-- Rows without the feed columns, stamped with 2026-03-31 00:00 UTC and
-- flagged when the insertion stamp parses and lies at most 24 months before.
-- Months between a stamp and that instant (a month end): whole months when
-- the stamp is also a month end, otherwise whole months plus the remaining
-- day-and-time difference over 31 days.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(InsDt, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(InsDt, '%Y%m%d %H:%M:%S') END AS ts
  FROM security_raw
), m AS (
  SELECT *, CASE
      WHEN ts IS NULL THEN NULL
      WHEN day(ts) = day(last_day(ts)) THEN ((2026 - year(ts)) * 12 + (3 - month(ts)))::DOUBLE
      ELSE (2026 - year(ts)) * 12 + (3 - month(ts))
           + ((31 - day(ts)) - (hour(ts) * 3600 + minute(ts) * 60 + second(ts)) / 86400.0) / 31.0
    END AS months
  FROM p
)
SELECT InsDt, issdt, prefix, product, issamt, cusip, coupon,
       TIMESTAMP '2026-03-31 00:00:00' AS NormalisationDate,
       coalesce(months <= 24, false) AS IsNew
FROM m
