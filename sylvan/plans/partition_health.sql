-- Offset gaps and quantiles of record lag per topic partition.
WITH d AS (SELECT DISTINCT topic, partition, "offset", epoch_us(timestamp) AS us FROM broker_records),
b AS (
  SELECT *, greatest(coalesce(max(us) OVER earlier - us, 0), 0) AS lag,
         coalesce("offset" - max("offset") OVER earlier - 1, 0) AS missing
  FROM d WINDOW earlier AS (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition ORDER BY lag) AS place,
         count(*) OVER (PARTITION BY topic, partition) AS n
  FROM b
)
SELECT topic, partition, count(*) AS n_records, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE missing > 0) AS n_gaps, sum(missing)::BIGINT AS n_missing, max(missing) AS largest_gap,
       max(lag) FILTER (WHERE place = (n * 50 + 99) // 100) AS p50_lag_us,
       max(lag) FILTER (WHERE place = (n * 90 + 99) // 100) AS p90_lag_us,
       max(lag) FILTER (WHERE place = (n * 99 + 99) // 100) AS p99_lag_us, max(lag) AS max_lag_us
FROM r GROUP BY topic, partition
