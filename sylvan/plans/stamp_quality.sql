-- Insertion stamps per source feed: null, unreadable, in the future
-- (after 2026-03-31 00:00 UTC) or fine.
WITH p AS (
  SELECT InsSrc, InsDt, CASE WHEN regexp_full_match(InsDt, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(InsDt, '%Y%m%d %H:%M:%S') END AS ts
  FROM security_raw
)
SELECT InsSrc, count(*)::BIGINT AS n_rows,
       count_if(InsDt IS NULL)::BIGINT AS n_null,
       count_if(InsDt IS NOT NULL AND ts IS NULL)::BIGINT AS n_bad,
       count_if(ts > TIMESTAMP '2026-03-31 00:00:00')::BIGINT AS n_future,
       count_if(ts <= TIMESTAMP '2026-03-31 00:00:00')::BIGINT AS n_ok
FROM p GROUP BY InsSrc
